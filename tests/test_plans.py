"""Physical plans keep the properties the jobs rely on at scale."""

import contextlib
import io
import re

from shelfwise.plans import catalogue, dashboard, history


def plan_of(df, mode: str = "simple") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_reports_stay_on_the_jvm_and_push_date_filters(spark, sf001):
    for job in (dashboard.total_revenue, dashboard.revenue_by_category_period, dashboard.sales_trend,
                dashboard.best_sellers, dashboard.category_analysis, dashboard.stock_change_activity):
        text = plan_of(job(spark, sf001))
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    text = plan_of(dashboard.revenue_by_category_period(spark, sf001), "formatted")
    assert "GreaterThanOrEqual(date,2025-03-01T00:00)" in text.replace(" ", "")
    assert "LessThan(date,2025-06-01T00:00)" in text.replace(" ", "")


def test_reports_read_only_the_columns_they_need(spark, sf001):
    text = plan_of(dashboard.total_revenue(spark, sf001))
    assert "ReadSchema: struct<product_id:string,stock_decreased:bigint>" in text
    assert "ReadSchema: struct<product_id:string,price:bigint>" in text


def test_sales_are_aggregated_before_the_product_join(spark, sf001):
    text = plan_of(dashboard.total_revenue(spark, sf001))
    join_at = text.index("Join")
    assert "partial_sum(stock_decreased" in text[join_at:]


def test_ordered_poll_work_shuffles_once_by_hour_bucket(spark, sf001):
    text = plan_of(history.daily_sales(spark, sf001))
    assert text.count("REPARTITION_BY_COL") == 1
    assert "hashpartitioning(product_id#" in text
    # The poll-level window is partitioned by variant, day and hour; only bucket summaries
    # are ordered per variant.
    assert re.search(r"windowspecdefinition\(product_id#\d+, date#\d+, hour#\d+, observed_at", text)


def test_last_values_need_no_full_shuffle(spark, sf001):
    text = plan_of(history.daily_prices(spark, sf001))
    assert "partial_max_by" in text and "Window" not in text


def test_page_bodies_are_never_shuffled(spark, sf001):
    for job in (catalogue.triage_pages, catalogue.flatten_variants, catalogue.promotion_joined,
                catalogue.ingest_counts, lambda s, d: catalogue.sanitize_observations(s, d, write=False)):
        text = plan_of(job(spark, sf001), "formatted")
        shuffled = re.findall(r"\(\d+\) (?:Broadcast)?Exchange\nInput \[\d+\]: \[(.*)\]", text)
        assert shuffled
        for columns in shuffled:
            assert not re.search(r"\b(body|v|p|x)#", columns)
    assert plan_of(catalogue.ingest_counts(spark, sf001)).count("FileScan") == 1
