"""Plan shape: no Python on the row path, pruned scans, filters reaching the scan."""

from ledgerline.plans import cohorts, comparisons, hierarchies, star_summaries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_analyses_stay_in_the_jvm(spark, sf001):
    for job in (star_summaries.brand_by_year, comparisons.store_loyalty, cohorts.channel_overlap, hierarchies.category_top_sellers):
        plan = _plan(job(spark, sf001))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, sf001):
    plan = _plan(star_summaries.brand_by_year(spark, sf001))
    assert "ReadSchema: struct<ss_sold_date_sk:bigint,ss_item_sk:bigint,ss_net_profit:decimal(7,2)>" in plan
    assert "PushedFilters: [IsNotNull(i_manufact_id), EqualTo(i_manufact_id,542)" in plan


def test_no_cartesian_product_of_line_data(spark, sf001):
    for job in (cohorts.cross_channel_rollup, cohorts.best_customer_total, comparisons.balanced_items):
        assert "CartesianProduct" not in _plan(job(spark, sf001))
