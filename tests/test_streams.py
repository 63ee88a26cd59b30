"""A query stream runs its templates in order and reports each statement."""

from ledgerline.plans import streams
from ledgerline.plans.layout import facts_by_day
from ledgerline.plans.stream_parameters import drawn_parameters
from ledgerline.plans.streams import FIRST_STREAM, TEMPLATES, run_query_stream, stream_order
from ledgerline.sources import Warehouse
from ledgerline.sources.files import exists


def test_first_stream_covers_every_template_once():
    assert len(FIRST_STREAM) == 99 and set(FIRST_STREAM) == set(TEMPLATES)
    assert sum(len(TEMPLATES[t]) for t in FIRST_STREAM) == 103


def test_stream_report_lists_statements_in_order(spark, sf001):
    rows = run_query_stream(spark, sf001, order=("14", "3", "7")).collect()
    assert [(r.position, r.template, r.analysis) for r in rows] == [
        (1, "14", "cross_channel_rollup"),
        (2, "14", "cross_channel_week"),
        (3, "3", "brand_by_year"),
        (4, "7", "store_promo_averages"),
    ]
    assert rows[0].rows == 100 and rows[0].error is None
    assert rows[3].error is not None  # the delivered data set has no demographics table


def test_a_number_stands_for_an_order_and_existing_values(spark, sf001):
    assert stream_order(0) == FIRST_STREAM
    assert stream_order(3) == stream_order(3) != stream_order(4) and set(stream_order(3)) == set(TEMPLATES)
    wh = Warehouse(spark, sf001)
    drawn = drawn_parameters(wh, 3, TEMPLATES)
    assert drawn == drawn_parameters(wh, 3, TEMPLATES) != drawn_parameters(wh, 4, TEMPLATES)
    assert drawn["cross_channel_rollup"]["year"] == drawn["cross_channel_week"]["year"]
    assert len(drawn["web_revenue_share"]["categories"]) == 3
    categories = {row[0] for row in wh["item"].select("i_category").distinct().collect()}
    assert set(drawn["web_revenue_share"]["categories"]) <= categories
    assert "category" not in drawn["follow_on_segments"]


def test_numbered_stream_runs_and_given_parameters_win(spark, sf001):
    given = {"category_revenue": {"year": 1890}}
    rows = run_query_stream(spark, sf001, 3, order=("42", "12", "43"), parameters=given).collect()
    assert [row.error for row in rows] == [None] * 3
    assert rows[0].rows == 0 and rows[1].rows > 0


def test_stream_reads_facts_by_day_and_leaves_no_copy(spark, sf001, monkeypatch):
    order = ("42", "21", "97", "76")
    whole = run_query_stream(spark, sf001, order=order).collect()
    copied = []

    def all_by_day(wh, folder):
        copied.append(folder)
        return facts_by_day(wh, folder, least_rows=1)

    monkeypatch.setattr(streams, "facts_by_day", all_by_day)
    by_day = run_query_stream(spark, sf001, order=order).collect()
    assert [(row.analysis, row.rows, row.error) for row in by_day] == [(row.analysis, row.rows, None) for row in whole]
    assert len(copied) == 1 and not exists(spark, copied[0])
