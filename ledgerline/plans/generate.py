"""Warehouse generator: the 24 tables at a scale factor, in parallel chunks.

Every value is a deterministic function of (row number, column, seed)
computed with column expressions on ``spark.range``, so rows never leave the
JVM, any partition count yields the same rows, and a lost task recomputes
exactly its own chunk. Returns are drawn from their parent sales (a hashed
share of the sale lines), so every return points to a real sale, is dated
after it and never returns more than was sold.

The domain value lists below are the warehouse's published attribute
domains; the rest of the content is synthetic.
"""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.schema import schema_of

# Customer demographic domains, in the order the demographic key enumerates them.
GENDERS = ("M", "F")
MARITAL_STATUSES = ("M", "S", "D", "W", "U")
EDUCATION_LEVELS = ("Primary", "Secondary", "College", "2 yr Degree", "4 yr Degree", "Advanced Degree", "Unknown")
CREDIT_RATINGS = ("Good", "High Risk", "Low Risk", "Unknown")
# Household buy-potential bands.
BUY_POTENTIALS = (">10000", "5001-10000", "1001-5000", "501-1000", "0-500", "Unknown")
# Item hierarchy: category names with their classes.
CATEGORIES = {
    "Books": ("arts", "business", "computers", "cooking", "entertainments", "fiction", "history", "home repair", "mystery", "parenting", "reference", "romance", "science", "self-help", "sports", "travel"),
    "Children": ("infants", "newborn", "school-uniforms", "toddlers"),
    "Electronics": ("audio", "automotive", "camcorders", "cameras", "disk drives", "dvd/vcr players", "karoke", "memory", "monitors", "musical", "personal", "portable", "scanners", "stereo", "televisions", "wireless"),
    "Home": ("accent", "bathroom", "bedding", "blinds/shades", "curtains/drapes", "decor", "flatware", "furniture", "glassware", "kids", "lighting", "mattresses", "paint", "rugs", "tables", "wallpaper"),
    "Jewelry": ("birdal", "bracelets", "consignment", "costume", "custom", "diamonds", "earings", "estate", "gold", "jewelry boxes", "loose stones", "mens watch", "pendants", "rings", "semi-precious", "womens watch"),
    "Men": ("accessories", "pants", "shirts", "sports-apparel"),
    "Music": ("classical", "country", "pop", "rock"),
    "Shoes": ("athletic", "kids", "mens", "womens"),
    "Sports": ("archery", "athletic shoes", "baseball", "basketball", "camping", "fishing", "fitness", "football", "golf", "guns", "hockey", "optics", "outdoor", "pools", "sailing", "tennis"),
    "Women": ("dresses", "fragrances", "maternity", "swimwear"),
}
COLOURS = ("almond", "antique", "aquamarine", "azure", "beige", "bisque", "black", "blanched", "blue", "blush", "brown", "burlywood", "burnished", "chartreuse", "chiffon", "chocolate", "coral", "cornflower", "cornsilk", "cream", "cyan", "dark", "deep", "dim", "dodger", "drab", "firebrick", "floral", "forest", "frosted", "gainsboro", "ghost", "goldenrod", "green", "grey", "honeydew", "hot", "indian", "ivory", "khaki", "lace", "lavender", "lawn", "lemon", "light", "lime", "linen", "magenta", "maroon", "medium", "metallic", "midnight", "mint", "misty", "moccasin", "navajo", "navy", "olive", "orange", "orchid", "pale", "papaya", "peach", "peru", "pink", "plum", "powder", "puff", "purple", "red", "rose", "rosy", "royal", "saddle", "salmon", "sandy", "seashell", "sienna", "sky", "slate", "smoke", "snow", "spring", "steel", "tan", "thistle", "tomato", "turquoise", "violet", "wheat", "white", "yellow")
UNITS = ("Bunch", "Bundle", "Box", "Carton", "Case", "Cup", "Dozen", "Dram", "Each", "Gram", "Gross", "Lb", "N/A", "Ounce", "Oz", "Pallet", "Pound", "Tbl", "Ton", "Tsp", "Unknown")
SIZES = ("petite", "small", "medium", "large", "extra large", "economy", "N/A")
REASONS = ("Package was damaged", "Stopped working", "Did not get it on time", "Not the product that was ordred", "Parts missing", "Does not work with a product that I have", "Gift exchange", "Did not like the color", "Did not like the model", "Did not like the make", "Did not like the warranty", "No service location in my area", "Found a better price in a store", "Found a better extended warranty in a store", "Not working any more", "Did not fit", "Wrong size", "Lost my job", "unauthoized purchase", "duplicate purchase", "its is a boy", "it is a girl", "reason 23", "reason 24", "reason 25", "reason 26", "reason 27", "reason 28", "reason 29", "reason 30", "reason 31", "reason 32", "reason 33", "reason 34", "reason 35")
SHIP_MODE_TYPES = ("REGULAR", "EXPRESS", "NEXT DAY", "OVERNIGHT", "TWO DAY", "LIBRARY")
CARRIERS = ("UPS", "FEDEX", "AIRBORNE", "USPS", "DHL", "TBS", "ZHOU", "ZOUROS", "MSC", "LATVIAN", "ALLIANCE", "ORIENTAL", "BARIAN", "BOXBUNDLES", "GREAT EASTERN", "DIAMOND", "RUPEKSA", "GERMA", "HARMSTORF", "PRIVATECARRIER")
STATES = ("AL", "AR", "CA", "CO", "GA", "IA", "IL", "IN", "KS", "KY", "LA", "MI", "MN", "MO", "MS", "NC", "NE", "NY", "OH", "OK", "SC", "SD", "TN", "TX", "VA", "WA", "WI")
# Place names shared by stores and customer addresses.
CITIES = ("Pleasant Valley", "Pleasant Hill", "Riverside", "Greenwood", "Pleasant Grove", "Oakland", "Midway", "Kingston", "Fairview", "Centerville", "Five Points", "Oak Grove", "Springdale", "Union", "Salem", "Franklin", "Glendale", "Mount Pleasant", "Shiloh", "Woodville")
COUNTIES = ("Ziebach County", "Fairfield County", "Walker County", "Williamson County", "Luce County", "Barrow County", "Daviess County", "Franklin Parish", "Richland County", "Hickory County", "Crook County", "Uinta County", "Fillmore County", "Burt County", "Bronx County", "Orange County")
WORDS = ("able", "bridge", "clear", "common", "final", "garden", "gentle", "happy", "heavy", "letter", "light", "machine", "market", "method", "modern", "narrow", "plain", "public", "ready", "river", "season", "signal", "steady", "travel", "useful", "voice", "warm", "window")

# Rows per unit of scale factor.
ROWS_PER_SCALE = {
    "store_sales": 1_050_000,
    "catalog_sales": 300_000,
    "web_sales": 150_000,
    "item": 18_000,
    "customer_dim": 50_000,
    "customer_address": 25_000,
    "store": 400,
}
FIRST_SALE, LAST_SALE = datetime.date(1998, 1, 1), datetime.date(2002, 12, 31)
CALENDAR_FIRST, CALENDAR_LAST = datetime.date(1998, 1, 1), datetime.date(2003, 12, 31)
JULIAN_OFFSET = 1721425


def julian(day: datetime.date) -> int:
    """The date key of a day: its Julian day number."""
    return day.toordinal() + JULIAN_OFFSET


def _h(tag: str, seed: int, *cols) -> Column:
    """A non-negative pseudo-random 62-bit value of the given columns, ``tag`` and ``seed``."""
    return F.abs(F.xxhash64(*cols, F.lit(tag), F.lit(seed))) % F.lit(1 << 62)


def _pick(values, index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (index % len(values) + 1).cast("int"))


def _between(tag: str, seed: int, lo: int, hi: int, *cols) -> Column:
    return (F.lit(lo) + _h(tag, seed, *cols) % (hi - lo + 1)).cast("bigint")


def _money(cents: Column) -> Column:
    return (cents / 100).cast("decimal(7,2)")


def _conform(df: DataFrame, table: str) -> DataFrame:
    """Select the table's columns in order and types; absent columns are NULL."""
    schema: StructType = schema_of(table)
    have = set(df.columns)
    return df.select(
        *[(F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def _business_id(n: Column) -> Column:
    """A 16-character business id from a number (letters A-P as base-16 digits)."""
    digits = [F.substring(F.lit("ABCDEFGHIJKLMNOP"), ((n / F.lit(16**k)).cast("bigint") % 16 + 1).cast("int"), 1) for k in range(15, -1, -1)]
    return F.concat(*digits)


# ---------------------------------------------------------------- dimensions


def date_dim(spark: SparkSession, first: datetime.date = CALENDAR_FIRST, last: datetime.date = CALENDAR_LAST) -> DataFrame:
    """The calendar: one row per day; the key is the Julian day number, month and Sunday-based week
    sequences run on across years."""
    days = spark.range(julian(first), julian(last) + 1, 1, 1).select(F.col("id").alias("d_date_sk"))
    d = F.date_add(F.lit(datetime.date(1970, 1, 1)), (F.col("d_date_sk") - julian(datetime.date(1970, 1, 1))).cast("int"))
    out = days.withColumn("d_date", d).select(
        "d_date_sk",
        _business_id(F.col("d_date_sk")).alias("d_date_id"),
        "d_date",
        ((F.year("d_date") - 1900) * 12 + F.month("d_date") - 1).alias("d_month_seq"),
        ((F.col("d_date_sk") - julian(datetime.date(1899, 12, 31))) / 7 + 1).cast("int").alias("d_week_seq"),
        ((F.year("d_date") - 1900) * 4 + F.quarter("d_date")).alias("d_quarter_seq"),
        F.year("d_date").alias("d_year"),
        (F.dayofweek("d_date") - 1).alias("d_dow"),
        F.month("d_date").alias("d_moy"),
        F.dayofmonth("d_date").alias("d_dom"),
        F.quarter("d_date").alias("d_qoy"),
        F.date_format("d_date", "EEEE").alias("d_day_name"),
        F.concat(F.year("d_date").cast("string"), F.lit("Q"), F.quarter("d_date").cast("string")).alias("d_quarter_name"),
        F.when(F.dayofweek("d_date").isin(1, 7), "Y").otherwise("N").alias("d_weekend"),
        (F.col("d_date_sk") - F.dayofmonth("d_date") + 1).alias("d_first_dom"),
        (F.col("d_date_sk") + F.datediff(F.last_day("d_date"), F.col("d_date"))).alias("d_last_dom"),
        (F.col("d_date_sk") - F.datediff(F.col("d_date"), F.add_months("d_date", -12))).alias("d_same_day_ly"),
        (F.col("d_date_sk") - F.datediff(F.col("d_date"), F.add_months("d_date", -3))).alias("d_same_day_lq"),
    )
    out = out.withColumns(
        {
            "d_fy_year": F.col("d_year"),
            "d_fy_quarter_seq": F.col("d_quarter_seq"),
            "d_fy_week_seq": F.col("d_week_seq"),
            "d_holiday": F.when((F.col("d_moy") == 12) & (F.col("d_dom") == 25), "Y").otherwise("N"),
            "d_following_holiday": F.when((F.col("d_moy") == 12) & (F.col("d_dom") == 26), "Y").otherwise("N"),
            **{c: F.lit("N") for c in ("d_current_day", "d_current_week", "d_current_month", "d_current_quarter", "d_current_year")},
        }
    )
    return _conform(out, "date_dim")


def time_dim(spark: SparkSession) -> DataFrame:
    """One row per second of the day; the key is the second of the day.

    Meal times: breakfast 06:00-08:59, lunch 11:00-13:59, dinner 17:00-19:59.
    """
    s = F.col("id")
    hour = (s / 3600).cast("int")
    out = spark.range(0, 86400, 1, 1).select(
        s.alias("t_time_sk"),
        _business_id(s).alias("t_time_id"),
        s.cast("int").alias("t_time"),
        hour.alias("t_hour"),
        ((s / 60).cast("int") % 60).alias("t_minute"),
        (s % 60).cast("int").alias("t_second"),
        F.when(hour < 12, "AM").otherwise("PM").alias("t_am_pm"),
        F.when(hour < 8, "third").when(hour < 16, "first").otherwise("second").alias("t_shift"),
        F.when(hour < 6, "night").when(hour < 12, "morning").when(hour < 18, "afternoon").when(hour < 22, "evening")
        .otherwise("night").alias("t_sub_shift"),
        F.when(hour.between(6, 8), "breakfast").when(hour.between(11, 13), "lunch").when(hour.between(17, 19), "dinner")
        .alias("t_meal_time"),
    )
    return _conform(out, "time_dim")


def _mixed_radix(index: Column, radices) -> list[Column]:
    """Digits of ``index`` in a mixed radix, least significant first."""
    digits, rest = [], index
    for r in radices:
        digits.append((rest % r).cast("int"))
        rest = (rest / r).cast("bigint")
    return digits


def customer_demographics(spark: SparkSession) -> DataFrame:
    """Every combination of the demographic attributes; the key enumerates them (gender fastest)."""
    radices = (2, 5, 7, 20, 4, 7, 7, 7)
    total = reduce(lambda a, b: a * b, radices)
    g, m, e, p, c, d1, d2, d3 = _mixed_radix(F.col("id"), radices)
    out = spark.range(0, total, 1, max(1, total // 500_000)).select(
        (F.col("id") + 1).alias("cd_demo_sk"),
        _pick(GENDERS, g).alias("cd_gender"),
        _pick(MARITAL_STATUSES, m).alias("cd_marital_status"),
        _pick(EDUCATION_LEVELS, e).alias("cd_education_status"),
        ((p + 1) * 500).alias("cd_purchase_estimate"),
        _pick(CREDIT_RATINGS, c).alias("cd_credit_rating"),
        d1.alias("cd_dep_count"),
        d2.alias("cd_dep_employed_count"),
        d3.alias("cd_dep_college_count"),
    )
    return _conform(out, "customer_demographics")


def household_demographics(spark: SparkSession) -> DataFrame:
    """Every combination of income band, buy potential, dependants (0-9) and vehicles (-1 to 4)."""
    band, buy, dep, veh = _mixed_radix(F.col("id"), (20, 6, 10, 6))
    out = spark.range(0, 7200, 1, 1).select(
        (F.col("id") + 1).alias("hd_demo_sk"),
        (band + 1).cast("bigint").alias("hd_income_band_sk"),
        _pick(BUY_POTENTIALS, buy).alias("hd_buy_potential"),
        dep.alias("hd_dep_count"),
        (veh - 1).alias("hd_vehicle_count"),
    )
    return _conform(out, "household_demographics")


def income_band(spark: SparkSession) -> DataFrame:
    """Twenty income bands of 10,000."""
    out = spark.range(0, 20, 1, 1).select(
        (F.col("id") + 1).alias("ib_income_band_sk"),
        F.when(F.col("id") == 0, 0).otherwise(F.col("id") * 10000 + 1).cast("int").alias("ib_lower_bound"),
        ((F.col("id") + 1) * 10000).cast("int").alias("ib_upper_bound"),
    )
    return _conform(out, "income_band")


def reason(spark: SparkSession, n: int | None = None) -> DataFrame:
    """``n`` return reasons, by default one for each description; further ones repeat the descriptions."""
    out = spark.range(0, n or len(REASONS), 1, 1).select(
        (F.col("id") + 1).alias("r_reason_sk"),
        _business_id(F.col("id") + 1).alias("r_reason_id"),
        _pick(REASONS, F.col("id")).alias("r_reason_desc"),
    )
    return _conform(out, "reason")


def ship_mode(spark: SparkSession) -> DataFrame:
    i = F.col("id")
    out = spark.range(0, 20, 1, 1).select(
        (i + 1).alias("sm_ship_mode_sk"),
        _business_id(i + 1).alias("sm_ship_mode_id"),
        _pick(SHIP_MODE_TYPES, i).alias("sm_type"),
        _pick(("AIR", "SURFACE", "SEA", "BIKE", "HAND CARRY", "MESSENGER"), (i / 6).cast("int")).alias("sm_code"),
        _pick(CARRIERS, i).alias("sm_carrier"),
        F.concat(F.lit("contract "), i.cast("string")).alias("sm_contract"),
    )
    return _conform(out, "ship_mode")


def _outlet(spark: SparkSession, n: int, seed: int, prefix: str, table: str, extra: dict) -> DataFrame:
    i = F.col("id")
    base = {
        f"{prefix}_sk": i + 1,
        f"{prefix}_id": _business_id(i + 1),
        f"{prefix}_rec_start_date": F.lit(datetime.date(1997, 1, 1)),
    }
    return _conform(spark.range(0, n, 1, 1).select(*[c.alias(k) for k, c in {**base, **extra}.items()]), table)


def warehouse(spark: SparkSession, n: int = 5, seed: int = 0) -> DataFrame:
    i = F.col("id")
    return _conform(
        spark.range(0, n, 1, 1).select(
            (i + 1).alias("w_warehouse_sk"),
            _business_id(i + 1).alias("w_warehouse_id"),
            F.concat(F.lit("Warehouse "), (i + 1).cast("string")).alias("w_warehouse_name"),
            _between("wsq", seed, 50_000, 1_000_000, i).cast("int").alias("w_warehouse_sq_ft"),
            _pick(STATES, _h("wst", seed, i)).alias("w_state"),
            F.lit("United States").alias("w_country"),
            F.lit(-5).cast("decimal(5,2)").alias("w_gmt_offset"),
        ),
        "warehouse",
    )


def web_site(spark: SparkSession, n: int = 7, seed: int = 0) -> DataFrame:
    i = F.col("id")
    return _conform(
        spark.range(0, n, 1, 1).select(
            (i + 1).alias("web_site_sk"),
            _business_id(i + 1).alias("web_site_id"),
            F.concat(F.lit("site_"), i.cast("string")).alias("web_name"),
            _pick(("pri", "anti", "able", "ought", "ese", "cally"), i).alias("web_company_name"),
        ),
        "web_site",
    )


def web_page(spark: SparkSession, n: int = 200, seed: int = 0) -> DataFrame:
    i = F.col("id")
    return _conform(
        spark.range(0, n, 1, 1).select(
            (i + 1).alias("wp_web_page_sk"),
            _business_id(i + 1).alias("wp_web_page_id"),
            _between("wpc", seed, 300, 7000, i).cast("int").alias("wp_char_count"),
            _pick(("welcome", "protected", "feedback", "general", "ad", "order", "dynamic"), i).alias("wp_type"),
        ),
        "web_page",
    )


def call_center(spark: SparkSession, n: int = 5, seed: int = 0) -> DataFrame:
    i = F.col("id")
    return _conform(
        spark.range(0, n, 1, 1).select(
            (i + 1).alias("cc_call_center_sk"),
            _business_id(i + 1).alias("cc_call_center_id"),
            _pick(("NY Metro", "Mid Atlantic", "North Midwest", "Pacific Northwest", "California"), i).alias("cc_name"),
            F.concat(F.lit("Manager "), i.cast("string")).alias("cc_manager"),
            _pick(("Williamson County", "Ziebach County", "Walker County", "Barrow County", "Luce County"), i).alias("cc_county"),
            F.lit(-5).cast("decimal(5,2)").alias("cc_gmt_offset"),
        ),
        "call_center",
    )


def catalog_page(spark: SparkSession, n: int = 1200, seed: int = 0) -> DataFrame:
    i = F.col("id")
    return _conform(
        spark.range(0, n, 1, 1).select(
            (i + 1).alias("cp_catalog_page_sk"),
            _business_id(i + 1).alias("cp_catalog_page_id"),
            ((i / 108).cast("int") + 1).alias("cp_catalog_number"),
            (i % 108 + 1).cast("int").alias("cp_catalog_page_number"),
        ),
        "catalog_page",
    )


def promotion(spark: SparkSession, n: int = 100, seed: int = 0) -> DataFrame:
    i = F.col("id")

    def flag(tag):
        return F.when(_h(tag, seed, i) % 2 == 0, "Y").otherwise("N")

    return _conform(
        spark.range(0, n, 1, 1).select(
            (i + 1).alias("p_promo_sk"),
            _business_id(i + 1).alias("p_promo_id"),
            *[flag(c).alias(c) for c in ("p_channel_dmail", "p_channel_email", "p_channel_catalog", "p_channel_tv",
                                         "p_channel_radio", "p_channel_press", "p_channel_event", "p_channel_demo")],
            F.lit("N").alias("p_discount_active"),
            F.lit(1000).cast("decimal(15,2)").alias("p_cost"),
        ),
        "promotion",
    )


def item(spark: SparkSession, n: int, seed: int = 0) -> DataFrame:
    """Items; about a third of the business ids have a second version with a later validity start."""
    i = F.col("id")
    cats = list(CATEGORIES)
    cat = _h("cat", seed, i) % len(cats)
    classes = F.element_at(
        F.array(*[F.array(*[F.lit(c) for c in CATEGORIES[k]]) for k in cats]), (cat + 1).cast("int")
    )
    class_index = _h("cls", seed, i) % 16
    version_of = F.when(_h("ver", seed, i) % 3 == 0, F.greatest(i - 1, F.lit(0))).otherwise(i)
    price = _between("prc", seed, 50, 30000, i)
    out = spark.range(0, n, 1, max(1, n // 200_000)).select(
        (i + 1).alias("i_item_sk"),
        _business_id(version_of + 1).alias("i_item_id"),
        F.when(version_of == i, F.lit(datetime.date(1997, 10, 27))).otherwise(F.lit(datetime.date(2000, 10, 27))).alias("i_rec_start_date"),
        F.concat_ws(" ", *[_pick(WORDS, _h(f"d{k}", seed, i)) for k in range(6)]).alias("i_item_desc"),
        _money(price).alias("i_current_price"),
        _money((price * 6 / 10).cast("bigint")).alias("i_wholesale_cost"),
        (cat + 1).cast("int").alias("i_category_id"),
        _pick(cats, cat).alias("i_category"),
        (class_index + 1).cast("int").alias("i_class_id"),
        F.element_at(classes, (class_index % F.size(classes) + 1).cast("int")).alias("i_class"),
        _between("brd", seed, 1, 10, i).cast("int").alias("__brand"),
        _between("mfg", seed, 1, 1000, i).cast("int").alias("i_manufact_id"),
        _pick(SIZES, _h("siz", seed, i)).alias("i_size"),
        _pick(COLOURS, _h("col", seed, i)).alias("i_color"),
        _pick(UNITS, _h("uni", seed, i)).alias("i_units"),
        _between("mgr", seed, 1, 100, i).cast("int").alias("i_manager_id"),
        F.concat_ws("", *[_pick(("ought", "able", "pri", "ese", "anti", "cally", "ation", "eing", "bar", "n st"), _h(f"p{k}", seed, i)) for k in range(3)]).alias("i_product_name"),
    )
    out = out.withColumns(
        {
            "i_brand_id": (F.col("i_category_id") * 1_000_000 + F.col("i_class_id") * 1000 + F.col("__brand")).cast("int"),
            "i_brand": F.concat(F.lower(F.col("i_category")), F.lit(" #"), F.col("__brand").cast("string")),
            "i_manufact": F.concat(F.lit("manufact"), F.col("i_manufact_id").cast("string")),
        }
    )
    return _conform(out, "item")


def customer_address(spark: SparkSession, n: int, seed: int = 0) -> DataFrame:
    i = F.col("id")
    state = _h("ast", seed, i) % len(STATES)
    out = spark.range(0, n, 1, max(1, n // 500_000)).select(
        (i + 1).alias("ca_address_sk"),
        _business_id(i + 1).alias("ca_address_id"),
        _between("num", seed, 1, 999, i).cast("string").alias("ca_street_number"),
        F.concat_ws(" ", _pick(WORDS, _h("sn1", seed, i)), _pick(WORDS, _h("sn2", seed, i))).alias("ca_street_name"),
        _pick(("Street", "Ave", "Blvd", "Way", "Lane", "Dr.", "Ct."), _h("sty", seed, i)).alias("ca_street_type"),
        F.concat(F.lit("Suite "), _between("ste", seed, 1, 500, i).cast("string")).alias("ca_suite_number"),
        _pick(CITIES, _h("cty", seed, i)).alias("ca_city"),
        _pick(COUNTIES, _h("cny", seed, i)).alias("ca_county"),
        _pick(STATES, state).alias("ca_state"),
        F.lpad((10000 + _h("zip", seed, i) % 90000).cast("string"), 5, "0").alias("ca_zip"),
        F.lit("United States").alias("ca_country"),
        (F.lit(-5) - (state % 2)).cast("decimal(5,2)").alias("ca_gmt_offset"),
        _pick(("single family", "apartment", "condo"), _h("loc", seed, i)).alias("ca_location_type"),
    )
    return _conform(out, "customer_address")


def customer(spark: SparkSession, n: int, n_addresses: int, seed: int = 0) -> DataFrame:
    i = F.col("id")
    first = F.concat(_pick(("Ka", "Me", "Lo", "Vi", "Su", "Ro"), _h("fn1", seed, i)), _pick(("ran", "lo", "nda", "sel", "ti"), _h("fn2", seed, i)))
    last = F.concat(_pick(("Ka", "Ma", "Sor", "Ti", "Ul", "Ne"), _h("ln1", seed, i)), _pick(("fabo", "nesel", "lozen", "mar"), _h("ln2", seed, i)))
    out = spark.range(0, n, 1, max(1, n // 500_000)).select(
        (i + 1).alias("c_customer_sk"),
        _business_id(i + 1).alias("c_customer_id"),
        _between("cdm", seed, 1, 1_920_800, i).alias("c_current_cdemo_sk"),
        _between("hdm", seed, 1, 7200, i).alias("c_current_hdemo_sk"),
        _between("adr", seed, 1, n_addresses, i).alias("c_current_addr_sk"),
        _between("fsd", seed, julian(FIRST_SALE), julian(LAST_SALE), i).alias("c_first_sales_date_sk"),
        _pick(("Mr.", "Mrs.", "Ms.", "Dr.", "Sir", "Miss"), _h("sal", seed, i)).alias("c_salutation"),
        first.alias("c_first_name"),
        last.alias("c_last_name"),
        F.when(_h("prf", seed, i) % 2 == 0, "Y").otherwise("N").alias("c_preferred_cust_flag"),
        _between("bdy", seed, 1, 28, i).cast("int").alias("c_birth_day"),
        _between("bmo", seed, 1, 12, i).cast("int").alias("c_birth_month"),
        _between("byr", seed, 1924, 1992, i).cast("int").alias("c_birth_year"),
        _pick(("UNITED STATES", "CANADA", "MEXICO", "GERMANY", "JAPAN", "BRAZIL"), _h("bct", seed, i)).alias("c_birth_country"),
        F.concat(first, F.lit("."), last, F.lit("@mail.example")).alias("c_email_address"),
    )
    out = out.withColumn("c_first_shipto_date_sk", F.col("c_first_sales_date_sk") + 30)
    return _conform(out, "customer_dim")


def store(spark: SparkSession, n: int, seed: int = 0) -> DataFrame:
    i = F.col("id")
    out = spark.range(0, n, 1, 1).select(
        (i + 1).alias("s_store_sk"),
        _business_id((i / 2).cast("bigint") + 1).alias("s_store_id"),
        F.lit(datetime.date(1997, 3, 13)).alias("s_rec_start_date"),
        _pick(("able", "ation", "bar", "eing", "ese", "ought", "pri", "anti", "cally"), i).alias("s_store_name"),
        _between("emp", seed, 200, 300, i).cast("int").alias("s_number_employees"),
        _between("flr", seed, 5_000_000, 10_000_000, i).cast("int").alias("s_floor_space"),
        _between("mkt", seed, 1, 10, i).cast("int").alias("s_market_id"),
        F.lit(1).alias("s_company_id"),
        F.lit("Unknown").alias("s_company_name"),
        _pick(CITIES, _h("cty", seed, i)).alias("s_city"),
        _pick(COUNTIES, _h("cny", seed, i)).alias("s_county"),
        _pick(STATES, _h("sst", seed, i)).alias("s_state"),
        F.lpad((10000 + _h("zip", seed, i) % 90000).cast("string"), 5, "0").alias("s_zip"),
        F.lit("United States").alias("s_country"),
        (F.lit(-5) - _h("sgm", seed, i) % 2).cast("decimal(5,2)").alias("s_gmt_offset"),
        F.lit(0.05).cast("decimal(5,2)").alias("s_tax_percentage"),
    )
    return _conform(out, "store")


# ---------------------------------------------------------------- facts


def _line_values(prefix: str, seed: int, line: Column) -> dict[str, Column]:
    """Quantities and money of one sale line, consistent per line (ext = unit x quantity)."""
    qty = _between(f"{prefix}q", seed, 1, 100, line)
    wholesale = _between(f"{prefix}w", seed, 100, 10000, line)
    listed = (wholesale * (100 + _h(f"{prefix}m", seed, line) % 200) / 100).cast("bigint")
    sold = (listed * (100 - _h(f"{prefix}d", seed, line) % 100) / 100).cast("bigint")
    ext_sales = sold * qty
    coupon = F.when(_h(f"{prefix}c", seed, line) % 10 == 0, (ext_sales / 10).cast("bigint")).otherwise(F.lit(0))
    tax = (ext_sales * (_h(f"{prefix}t", seed, line) % 9) / 100).cast("bigint")
    net_paid = ext_sales - coupon
    return {
        "quantity": qty.cast("int"),
        "wholesale_cost": _money(wholesale),
        "list_price": _money(listed),
        "sales_price": _money(sold),
        "ext_discount_amt": _money((listed - sold) * qty),
        "ext_sales_price": _money(ext_sales),
        "ext_wholesale_cost": _money(wholesale * qty),
        "ext_list_price": _money(listed * qty),
        "ext_tax": _money(tax),
        "coupon_amt": _money(coupon),
        "net_paid": _money(net_paid),
        "net_paid_inc_tax": _money(net_paid + tax),
        "net_profit": _money(net_paid - wholesale * qty),
        "__cents_paid": net_paid,
        "__cents_tax": tax,
    }


def _sales_keys(n_lines: int, partitions: int, spark: SparkSession, lines_per_order: int) -> DataFrame:
    return spark.range(0, n_lines, 1, partitions).select(
        F.col("id").alias("__line"),
        (F.col("id") / lines_per_order).cast("bigint").alias("__order"),
        (F.col("id") % lines_per_order).alias("__position"),
    )


def _order_item(tag: str, seed: int, n_items: int) -> Column:
    """Item of a line: consecutive items from a hashed start per order, so no item repeats in an order."""
    start = _h(tag, seed, F.col("__order")) % n_items
    return (start + F.col("__position")) % n_items + 1


def store_sales(spark: SparkSession, scale: float, partitions: int, dims: dict, seed: int = 0) -> DataFrame:
    n = max(1, int(ROWS_PER_SCALE["store_sales"] * scale))
    # Tickets have 1 to 20 lines: each ticket owns 20 line slots and keeps a hashed number of them.
    base = _sales_keys(2 * n, partitions, spark, 20).filter(
        F.col("__position") <= _h("tsz", seed, F.col("__order")) % 20
    )
    line, order = F.col("__line"), F.col("__order")
    values = _line_values("ss", seed, line)
    out = base.select(
        _between("sdt", seed, julian(FIRST_SALE), julian(LAST_SALE), order).alias("ss_sold_date_sk"),
        _between("stm", seed, 28800, 79199, order).alias("ss_sold_time_sk"),
        _order_item("itm", seed, dims["item"]).alias("ss_item_sk"),
        _between("cus", seed, 1, dims["customer_dim"], order).alias("ss_customer_sk"),
        _between("cdm", seed, 1, 1_920_800, order).alias("ss_cdemo_sk"),
        _between("hdm", seed, 1, 7200, order).alias("ss_hdemo_sk"),
        _between("adr", seed, 1, dims["customer_address"], order).alias("ss_addr_sk"),
        _between("sto", seed, 1, dims["store"], order).alias("ss_store_sk"),
        _between("prm", seed, 1, 100, line).alias("ss_promo_sk"),
        (order + 1).alias("ss_ticket_number"),
        *[c.alias(f"ss_{k}") for k, c in values.items()],
    )
    return out


def _remote_sales(spark: SparkSession, prefix: str, table: str, scale: float, partitions: int, dims: dict, seed: int) -> DataFrame:
    n = max(1, int(ROWS_PER_SCALE[table] * scale))
    base = _sales_keys(n, partitions, spark, 4)
    line, order = F.col("__line"), F.col("__order")
    values = _line_values(prefix, seed, line)
    bill = _between(f"{prefix}bc", seed, 1, dims["customer_dim"], order)
    other = _between(f"{prefix}sc", seed, 1, dims["customer_dim"], order)
    ship_to = F.when(_h(f"{prefix}sd", seed, order) % 100 < 15, other).otherwise(bill)
    sold = _between(f"{prefix}dt", seed, julian(FIRST_SALE), julian(LAST_SALE), order)
    cols = {
        "sold_date_sk": sold,
        "sold_time_sk": _between(f"{prefix}tm", seed, 0, 86399, order),
        "ship_date_sk": sold + _between(f"{prefix}sh", seed, 1, 120, line),
        "bill_customer_sk": bill,
        "bill_cdemo_sk": _between(f"{prefix}bd", seed, 1, 1_920_800, order),
        "bill_hdemo_sk": _between(f"{prefix}bh", seed, 1, 7200, order),
        "bill_addr_sk": _between(f"{prefix}ba", seed, 1, dims["customer_address"], order),
        "ship_customer_sk": ship_to,
        "ship_cdemo_sk": _between(f"{prefix}sdm", seed, 1, 1_920_800, order),
        "ship_hdemo_sk": _between(f"{prefix}shd", seed, 1, 7200, order),
        "ship_addr_sk": _between(f"{prefix}sa", seed, 1, dims["customer_address"], order),
        "ship_mode_sk": _between(f"{prefix}sm", seed, 1, 20, line),
        "warehouse_sk": F.when(_h(f"{prefix}wh", seed, order) % 10 < 3, _between(f"{prefix}wl", seed, 1, 5, line))
        .otherwise(_between(f"{prefix}wo", seed, 1, 5, order)),
        "item_sk": _order_item(f"{prefix}it", seed, dims["item"]),
        "promo_sk": _between(f"{prefix}pr", seed, 1, 100, line),
        "order_number": order + 1,
    }
    if prefix == "cs":
        cols["call_center_sk"] = _between("cscc", seed, 1, 5, order)
        cols["catalog_page_sk"] = _between("cscp", seed, 1, 1200, line)
    else:
        cols["web_page_sk"] = _between("wswp", seed, 1, 200, line)
        cols["web_site_sk"] = _between("wsws", seed, 1, 7, order)
    ship_cost = (values["__cents_paid"] * (_h(f"{prefix}sc2", seed, line) % 10) / 100).cast("bigint")
    values["ext_ship_cost"] = _money(ship_cost)
    values["net_paid_inc_ship"] = _money(values["__cents_paid"] + ship_cost)
    values["net_paid_inc_ship_tax"] = _money(values["__cents_paid"] + ship_cost + values["__cents_tax"])
    return base.select(*[c.alias(f"{prefix}_{k}") for k, c in {**cols, **values}.items()])


def catalog_sales(spark: SparkSession, scale: float, partitions: int, dims: dict, seed: int = 0) -> DataFrame:
    return _remote_sales(spark, "cs", "catalog_sales", scale, partitions, dims, seed)


def web_sales(spark: SparkSession, scale: float, partitions: int, dims: dict, seed: int = 0) -> DataFrame:
    return _remote_sales(spark, "ws", "web_sales", scale, partitions, dims, seed)


def returns_of(sales: DataFrame, channel: str, rate: int = 10, seed: int = 0) -> DataFrame:
    """Returns drawn from a hashed ``rate`` percent of the sale lines: dated 1-120 days after the
    sale, returning 1 to all of the units sold."""
    sp = {"store": "ss", "catalog": "cs", "web": "ws"}[channel]
    rp = {"store": "sr", "catalog": "cr", "web": "wr"}[channel]
    order = "ticket_number" if channel == "store" else "order_number"
    key = F.col(f"{sp}_{order}")
    item_col = F.col(f"{sp}_item_sk")
    chosen = sales.filter(_h(f"{rp}pick", seed, key, item_col) % 100 < rate)
    qty = F.lit(1) + _h(f"{rp}qty", seed, key, item_col) % F.greatest(F.col(f"{sp}_quantity"), F.lit(1))
    share = qty / F.greatest(F.col(f"{sp}_quantity"), F.lit(1))
    paid = F.col(f"{sp}_net_paid")

    def part(c):
        return (c * share).cast("decimal(7,2)")

    amount = part(paid)
    tax = part(F.col(f"{sp}_ext_tax"))
    fee = (F.lit(50) + _h(f"{rp}fee", seed, key) % 5000).cast("bigint")
    cols = {
        "returned_date_sk": F.col(f"{sp}_sold_date_sk") + _between(f"{rp}dly", seed, 1, 120, key, item_col),
        "item_sk": item_col,
        f"{order}": key,
        "return_quantity": qty.cast("int"),
        "return_tax": tax,
        "return_amt_inc_tax": (amount + tax).cast("decimal(7,2)"),
        "fee": _money(fee),
        "return_ship_cost": part(F.col(f"{sp}_ext_list_price") / 20),
        "refunded_cash": part(paid / 2),
        "reversed_charge": part(paid / 4),
        "net_loss": part(paid / 3),
    }
    if channel == "store":
        cols.update(
            {
                "return_time_sk": F.col("ss_sold_time_sk"),
                "customer_sk": F.col("ss_customer_sk"),
                "cdemo_sk": F.col("ss_cdemo_sk"),
                "hdemo_sk": F.col("ss_hdemo_sk"),
                "addr_sk": F.col("ss_addr_sk"),
                "store_sk": F.col("ss_store_sk"),
                "reason_sk": _between("srrs", seed, 1, len(REASONS), key, item_col),
                "return_amt": amount,
                "store_credit": part(paid / 4),
            }
        )
    else:
        cols.update(
            {
                "returned_time_sk": F.col(f"{sp}_sold_time_sk"),
                "refunded_customer_sk": F.col(f"{sp}_bill_customer_sk"),
                "refunded_cdemo_sk": F.col(f"{sp}_bill_cdemo_sk"),
                "refunded_hdemo_sk": F.col(f"{sp}_bill_hdemo_sk"),
                "refunded_addr_sk": F.col(f"{sp}_bill_addr_sk"),
                "returning_customer_sk": F.col(f"{sp}_ship_customer_sk"),
                "returning_cdemo_sk": F.col(f"{sp}_ship_cdemo_sk"),
                "returning_hdemo_sk": F.col(f"{sp}_ship_hdemo_sk"),
                "returning_addr_sk": F.col(f"{sp}_ship_addr_sk"),
                "reason_sk": _between(f"{rp}rs", seed, 1, len(REASONS), key, item_col),
            }
        )
        if channel == "catalog":
            cols.update(
                {
                    "call_center_sk": F.col("cs_call_center_sk"),
                    "catalog_page_sk": F.col("cs_catalog_page_sk"),
                    "ship_mode_sk": F.col("cs_ship_mode_sk"),
                    "warehouse_sk": F.col("cs_warehouse_sk"),
                    "return_amount": amount,
                    "store_credit": part(paid / 4),
                }
            )
        else:
            cols.update({"web_page_sk": F.col("ws_web_page_sk"), "return_amt": amount, "account_credit": part(paid / 4)})
    table = {"store": "store_returns", "catalog": "catalog_returns", "web": "web_returns"}[channel]
    return _conform(chosen.select(*[c.alias(f"{rp}_{k}") for k, c in cols.items()]), table)


def inventory(spark: SparkSession, n_items: int, partitions: int, seed: int = 0, warehouses: int = 5) -> DataFrame:
    """Weekly (Thursday) stock per tracked item and warehouse."""
    first_thursday = FIRST_SALE + datetime.timedelta(days=(3 - FIRST_SALE.weekday()) % 7)
    weeks = (LAST_SALE - first_thursday).days // 7 + 1
    tracked = max(1, n_items // 4)
    total = weeks * tracked * warehouses
    i = F.col("id")
    week = (i / (tracked * warehouses)).cast("bigint")
    rest = i % (tracked * warehouses)
    item_sk = (rest / warehouses).cast("bigint") * 4 + 1
    base_level = _between("invb", seed, 50, 900, item_sk)
    spike = F.when(_h("invs", seed, i) % 100 == 0, F.lit(10)).otherwise(F.lit(1))
    out = spark.range(0, total, 1, partitions).select(
        (F.lit(julian(first_thursday)) + week * 7).alias("inv_date_sk"),
        item_sk.alias("inv_item_sk"),
        (rest % warehouses + 1).alias("inv_warehouse_sk"),
        F.when(_h("invn", seed, i) % 20 == 0, F.lit(None)).otherwise(
            base_level * spike + _h("invv", seed, i) % 100
        ).cast("int").alias("inv_quantity_on_hand"),
    )
    return _conform(out, "inventory")


def retail_tables(spark: SparkSession, scale: float = 1.0, partitions: int = 4, seed: int = 0) -> dict[str, DataFrame]:
    """All 24 warehouse tables at ``scale`` as lazy DataFrames (facts in ``partitions`` chunks)."""
    sizes = {t: max(1, int(r * scale)) for t, r in ROWS_PER_SCALE.items() if t in ("item", "customer_dim", "customer_address", "store")}
    sizes["store"] = max(6, sizes["store"])
    sizes["item"] = max(60, sizes["item"])
    ss = store_sales(spark, scale, partitions, sizes, seed)
    cs = catalog_sales(spark, scale, partitions, sizes, seed)
    ws = web_sales(spark, scale, partitions, sizes, seed)
    return {
        "store_sales": _conform(ss, "store_sales"),
        "store_returns": returns_of(ss, "store", seed=seed),
        "catalog_sales": _conform(cs, "catalog_sales"),
        "catalog_returns": returns_of(cs, "catalog", seed=seed),
        "web_sales": _conform(ws, "web_sales"),
        "web_returns": returns_of(ws, "web", seed=seed),
        "inventory": inventory(spark, sizes["item"], partitions, seed),
        "store": store(spark, sizes["store"], seed),
        "call_center": call_center(spark, seed=seed),
        "catalog_page": catalog_page(spark, seed=seed),
        "web_site": web_site(spark, seed=seed),
        "web_page": web_page(spark, seed=seed),
        "warehouse": warehouse(spark, seed=seed),
        "customer_dim": customer(spark, sizes["customer_dim"], sizes["customer_address"], seed),
        "customer_address": customer_address(spark, sizes["customer_address"], seed),
        "customer_demographics": customer_demographics(spark),
        "date_dim": date_dim(spark),
        "household_demographics": household_demographics(spark),
        "item": item(spark, sizes["item"], seed),
        "income_band": income_band(spark),
        "promotion": promotion(spark, seed=seed),
        "reason": reason(spark),
        "ship_mode": ship_mode(spark),
        "time_dim": time_dim(spark),
    }


def generate_retail_tables(
    spark: SparkSession, root: str, scale: float = 1.0, fmt: str = "parquet", partitions: int = 4, seed: int = 0
) -> DataFrame:
    """Generate the 24 tables at ``scale`` and write each to ``<root>/<table>`` (replacing it);
    returns one row per table with the rows written."""
    from ledgerline.sources.writers import write_table

    written = []
    for name, df in retail_tables(spark, scale, partitions, seed).items():
        write_table(df, f"{root}/{name}", fmt)
        written.append((name, spark.read.schema(df.schema).format("csv" if fmt == "text" else fmt).options(
            **({"sep": "|", "encoding": "ISO-8859-1", "quote": ""} if fmt == "text" else {})
        ).load(f"{root}/{name}").count()))
    return spark.createDataFrame(written, "table_name string, rows bigint")

