"""Parameters for numbered query streams, drawn from what a data set holds.

A stream's number decides every draw, so a stream can be repeated. Draws by value come from the columns
that an analysis compares with them, and dates from the years that have sales; a stream therefore asks
about states, categories or months that exist. Parameters without an entry here keep their defaults.
"""

from __future__ import annotations

import inspect
import random
from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import functions as F

from ledgerline.sources import Warehouse

#: The column that holds a parameter's possible values.
COLUMNS = {
    "state": ("customer_address", "ca_state"), "states": ("customer_address", "ca_state"),
    "counties": ("customer_address", "ca_county"), "city": ("customer_address", "ca_city"),
    "gmt_offset": ("customer_address", "ca_gmt_offset"), "cities": ("store", "s_city"), "store_name": ("store", "s_store_name"),
    "category": ("item", "i_category"), "categories": ("item", "i_category"), "colours": ("item", "i_color"),
    "manager": ("item", "i_manager_id"), "manufacturer": ("item", "i_manufact_id"), "manufacturers": ("item", "i_manufact_id"),
    "gender": ("customer_demographics", "cd_gender"), "marital": ("customer_demographics", "cd_marital_status"),
    "education": ("customer_demographics", "cd_education_status"), "potentials": ("household_demographics", "hd_buy_potential"),
    "buy_potential": ("household_demographics", "hd_buy_potential"), "company": ("web_site", "web_company_name"),
    "carriers": ("ship_mode", "sm_carrier"), "reason": ("reason", "r_reason_desc"),
}
#: Templates that compare a parameter with another column. None keeps the default: a class belongs to its category.
EXCEPTIONS = {
    ("1", "state"): ("store", "s_state"), ("27", "states"): ("store", "s_state"), ("36", "states"): ("store", "s_state"),
    ("16", "counties"): ("call_center", "cc_county"), ("34", "counties"): ("store", "s_county"), ("73", "counties"): ("store", "s_county"),
    ("43", "gmt_offset"): ("store", "s_gmt_offset"), ("54", "category"): None,
}
DATES = ("start", "date", "dates")
#: Years of sales that some analyses need after the one they start from.
LATER_YEARS = 2


def column_of(template: str, name: str) -> tuple[str, str] | None:
    return EXCEPTIONS.get((template, name), COLUMNS.get(name))


def possible_values(wh: Warehouse, columns: set[tuple[str, str]]) -> dict[tuple[str, str], list]:
    """The distinct values of dimension columns, in order; one read of each table. Tables that are absent have none."""
    found = {}
    for table in sorted({table for table, _ in columns if wh.has(table)}):
        names = sorted({name for of, name in columns if of == table} & set(wh[table].columns))
        row = wh[table].agg(*[F.array_sort(F.collect_set(name)).alias(name) for name in names]).first()
        found |= {(table, name): row[name] for name in names}
    return found


def first_years(wh: Warehouse) -> list[int]:
    """Years of store sales that others follow, or the first year if there are too few."""
    first, last = wh["store_sales"].agg(F.min("ss_sold_date_sk"), F.max("ss_sold_date_sk")).first()
    years = wh["date_dim"].where(F.col("d_date_sk").isin([key for key in (first, last) if key is not None]))
    low, high = years.agg(F.min("d_year"), F.max("d_year")).first()
    return [] if low is None else list(range(low, max(low, high - LATER_YEARS) + 1))


def _draw_time(draw: random.Random, name: str, default, year: int):
    """A value for a parameter that names a time, within ``year``."""
    day = lambda: (date(year, 1, 1) + timedelta(days=draw.randrange(365))).isoformat()
    if name == "year":
        return year
    if name == "month":
        return draw.randint(1, 12)
    if name == "month_seq":  # months since January 1900
        return (year - 1900) * 12 + draw.randrange(12)
    if name == "quarter":
        quarter = draw.randint(1, 4)
        return f"{year}Q{quarter}" if isinstance(default, str) else quarter
    return tuple(day() for _ in default) if isinstance(default, tuple) else day()


def drawn_parameters(wh: Warehouse, number: int, templates: dict[str, tuple[Callable, ...]]) -> dict[str, dict]:
    """Keyword arguments for every analysis in stream ``number``; statements of one template share theirs.

    A list gets as many values as its default has, or all that exist if these are fewer. Empty lists stay empty.
    """
    defaults = {
        (template, job.__name__, name): parameter.default
        for template, jobs in templates.items() for job in jobs
        for name, parameter in list(inspect.signature(job).parameters.items())[2:]
    }
    values = possible_values(wh, {column_of(template, name) for template, _, name in defaults} - {None})
    years = first_years(wh)
    drawn = {}
    for (template, job, name), default in defaults.items():
        draw = random.Random(f"{number} {template} {name}")
        options = values.get(column_of(template, name))
        if years and name in ("year", "month", "month_seq", "quarter", *DATES):
            value = _draw_time(draw, name, default, random.Random(f"{number} {template}").choice(years))
        elif options and isinstance(default, tuple):
            value = tuple(type(default[0])(option) for option in draw.sample(options, min(len(default), len(options)))) if default else default
        elif options:
            value = type(default)(draw.choice(options))
        else:
            continue
        drawn.setdefault(job, {})[name] = value
    return drawn
