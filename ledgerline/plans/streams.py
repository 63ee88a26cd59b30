"""Query streams: the parameterised analyses run one after another in a stream's order.

A stream is an ordered list of template numbers; each template runs its
analyses (two for the templates with a second statement) with the stream's
parameters, by default those each analysis declares. Every analysis is run
to completion and counted; the result lists position, template, analysis,
rows and seconds. An analysis that fails (for example because the data set
lacks a table it reads) is reported with its error instead of stopping the
stream.
"""

from __future__ import annotations

import random
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import (
    bands,
    baskets,
    channel_totals,
    cohorts,
    comparisons,
    demographics,
    fulfilment,
    growth,
    hierarchies,
    ledgers,
    outliers,
    peers,
    profiles,
    rankings,
    revenue_share,
    star_summaries,
    stock,
    traffic,
)
from ledgerline.plans.layout import facts_by_day
from ledgerline.plans.stream_parameters import drawn_parameters
from ledgerline.sources import Warehouse
from ledgerline.sources.scratch import scratch_folder

# Template order of the first query stream.
FIRST_STREAM = (
    "96", "7", "75", "44", "39", "80", "32", "19", "25", "78", "86", "1", "91", "21", "43", "27", "94", "45", "58", "64",
    "36", "33", "46", "62", "16", "10", "63", "69", "60", "59", "37", "98", "85", "70", "67", "28", "81", "97", "66", "90",
    "17", "47", "95", "92", "3", "51", "35", "49", "9", "31", "11", "93", "29", "38", "22", "89", "15", "6", "52", "50",
    "42", "41", "8", "12", "20", "88", "82", "23", "14", "57", "65", "71", "34", "48", "30", "74", "87", "77", "73", "84",
    "54", "55", "56", "2", "26", "40", "72", "53", "79", "18", "13", "24", "4", "99", "68", "83", "61", "5", "76",
)

TEMPLATES = {
    "1": (peers.store_heavy_returners,),
    "2": (growth.weekday_growth,),
    "3": (star_summaries.brand_by_year,),
    "4": (growth.catalog_growth_leaders,),
    "5": (ledgers.channel_profit_ledger,),
    "6": (peers.premium_item_states,),
    "7": (demographics.store_promo_averages,),
    "8": (cohorts.preferred_zip_profit,),
    "9": (bands.quantity_band_choice,),
    "10": (demographics.county_shopper_profile,),
    "11": (growth.web_growth_leaders,),
    "12": (revenue_share.web_revenue_share,),
    "13": (demographics.profile_sales_averages,),
    "14": (cohorts.cross_channel_rollup, cohorts.cross_channel_week),
    "15": (star_summaries.catalog_sales_by_zip,),
    "16": (fulfilment.catalog_split_orders,),
    "17": (fulfilment.repurchase_statistics,),
    "18": (demographics.catalog_geography_averages,),
    "19": (star_summaries.out_of_zip_brands,),
    "20": (revenue_share.catalog_revenue_share,),
    "21": (stock.inventory_shift,),
    "22": (hierarchies.inventory_rollup,),
    "23": (cohorts.best_customer_total, cohorts.best_customer_detail),
    "24": (peers.returned_colour_spend_first, peers.returned_colour_spend_second),
    "25": (fulfilment.repurchase_profit,),
    "26": (demographics.catalog_promo_averages,),
    "27": (demographics.state_item_averages,),
    "28": (bands.list_price_bands,),
    "29": (fulfilment.repurchase_quantities,),
    "30": (peers.web_heavy_returners,),
    "31": (growth.county_web_growth,),
    "32": (peers.catalog_excess_discount,),
    "33": (channel_totals.manufacturer_revenue,),
    "34": (baskets.large_baskets,),
    "35": (demographics.state_shopper_profile,),
    "36": (hierarchies.margin_hierarchy,),
    "37": (stock.catalog_stocked_items,),
    "38": (cohorts.all_channel_shoppers,),
    "39": (stock.volatile_inventory_pairs, stock.very_volatile_inventory_pairs),
    "40": (bands.net_sales_shift,),
    "41": (profiles.matching_products,),
    "42": (star_summaries.category_revenue,),
    "43": (bands.store_weekday_sales,),
    "44": (rankings.best_and_worst_items,),
    "45": (star_summaries.web_sales_by_area,),
    "46": (baskets.weekend_travellers,),
    "47": (outliers.store_monthly_outliers,),
    "48": (demographics.profile_quantity,),
    "49": (rankings.return_ratio_ranks,),
    "50": (bands.return_delay,),
    "51": (comparisons.web_overtakes_store,),
    "52": (star_summaries.brand_revenue,),
    "53": (outliers.manufacturer_outliers,),
    "54": (cohorts.follow_on_segments,),
    "55": (star_summaries.manager_brand_revenue,),
    "56": (channel_totals.colour_revenue,),
    "57": (outliers.catalog_monthly_outliers,),
    "58": (comparisons.balanced_items,),
    "59": (growth.store_weekday_growth,),
    "60": (channel_totals.category_item_revenue,),
    "61": (traffic.promotion_share,),
    "62": (bands.web_shipping_delay,),
    "63": (outliers.manager_outliers,),
    "64": (traffic.repeat_cross_sales,),
    "65": (peers.slow_items,),
    "66": (traffic.warehouse_months,),
    "67": (hierarchies.category_top_sellers,),
    "68": (baskets.month_start_travellers,),
    "69": (demographics.store_only_profile,),
    "70": (hierarchies.profit_hierarchy,),
    "71": (bands.mealtime_revenue,),
    "72": (traffic.stock_shortfalls,),
    "73": (baskets.small_baskets,),
    "74": (growth.web_payment_growth,),
    "75": (growth.declining_products,),
    "76": (channel_totals.null_key_sales,),
    "77": (ledgers.outlet_profit,),
    "78": (comparisons.store_loyalty,),
    "79": (baskets.monday_tickets,),
    "80": (ledgers.promoted_outlet_profit,),
    "81": (peers.catalog_heavy_returners,),
    "82": (stock.store_stocked_items,),
    "83": (comparisons.return_mix,),
    "84": (demographics.income_band_customers,),
    "85": (demographics.web_return_reasons,),
    "86": (hierarchies.web_revenue_hierarchy,),
    "87": (cohorts.store_only_shoppers,),
    "88": (traffic.half_hour_traffic,),
    "89": (outliers.class_outliers,),
    "90": (traffic.morning_evening_ratio,),
    "91": (demographics.call_center_losses,),
    "92": (peers.web_excess_discount,),
    "93": (traffic.sales_after_returns,),
    "94": (fulfilment.web_split_orders,),
    "95": (fulfilment.returned_split_orders,),
    "96": (traffic.half_hour_count,),
    "97": (cohorts.channel_overlap,),
    "98": (revenue_share.store_revenue_share,),
    "99": (bands.catalog_shipping_delay,),
}

STREAM_SCHEMA = "position int, template string, analysis string, rows bigint, seconds double, error string"


def stream_order(number: int) -> tuple[str, ...]:
    """The order of the templates in a numbered stream."""
    if number == 0:
        return FIRST_STREAM
    return tuple(random.Random(number).sample(FIRST_STREAM, len(FIRST_STREAM)))


def run_query_stream(
    spark: SparkSession, source, number: int = 0, order: Sequence[str] | None = None, parameters: dict | None = None
) -> DataFrame:
    """Run the analyses of stream ``number`` against ``source`` one after another.

    Stream 0 has the parameters that the analyses declare; any other number stands for an order and
    parameters of its own, which are the same in every run over the same data. ``order`` replaces the stream's order, and
    ``parameters`` maps an analysis name to keyword arguments that replace the stream's.

    Large facts are first copied by date, so that each analysis reads only the days it asks about.
    """
    order = order or stream_order(number)
    chosen = {template: TEMPLATES[template] for template in order}
    drawn = drawn_parameters(Warehouse(spark, source), number, chosen) if number else {}
    given = parameters or {}
    parameters = {name: drawn.get(name, {}) | given.get(name, {}) for name in {*drawn, *given}}
    jobs = [(template, job) for template in order for job in TEMPLATES[template]]
    report = []
    with scratch_folder(spark, "stream") as folder:
        wh = facts_by_day(Warehouse(spark, source), folder)
        for position, (template, job) in enumerate(jobs, 1):
            start = time.perf_counter()
            try:
                counted = Observation()
                result = job(spark, wh, **parameters.get(job.__name__, {})).observe(counted, F.count(F.lit(1)).alias("rows"))
                result.write.format("noop").mode("overwrite").save()  # computes every column, unlike a count
                rows, error = counted.get["rows"], None
            except Exception as exc:
                rows, error = None, f"{type(exc).__name__}: {str(exc).splitlines()[0][:200]}"
            report.append((position, template, job.__name__, rows, round(time.perf_counter() - start, 3), error))
    return spark.createDataFrame(report, STREAM_SCHEMA)
