"""Every job with an exact answer agrees with reference SQL run by DuckDB over the same tables,
on the regular tables and on a small copy full of nulls, repeats and repeated keys."""

import pytest

from compare import diff
from shelfwise.plans import (
    analysis_sql, catalogue, catalogue_sql, dashboard, dashboard_sql, history, history_sql, migration, migration_sql,
)

REFERENCE = [
    (catalogue.read_listing_pages, catalogue_sql.READ_LISTING_PAGES),
    (catalogue.triage_pages, catalogue_sql.TRIAGE_PAGES),
    (catalogue.flatten_variants, catalogue_sql.FLATTEN_VARIANTS),
    (catalogue.promotion_last, catalogue_sql.PROMOTION_LAST),
    (catalogue.promotion_joined, catalogue_sql.PROMOTION_JOINED),
    (lambda s, d: catalogue.sanitize_observations(s, d, write=False), catalogue_sql.SANITIZE_OBSERVATIONS),
    (catalogue.sanitize_observations, catalogue_sql.SANITIZE_OBSERVATIONS),
    (catalogue.ingest_counts, catalogue_sql.INGEST_COUNTS),
    (catalogue.crawl_coverage, catalogue_sql.CRAWL_COVERAGE),
    (catalogue.category_slugs, catalogue_sql.CATEGORY_SLUGS),
    (catalogue.category_slugs_split, catalogue_sql.CATEGORY_SLUGS_SPLIT),
    (migration.clean_numbers, catalogue_sql.CLEAN_NUMBERS),
    (migration.assign_product_ids, migration_sql.ASSIGN_PRODUCT_IDS),
    (migration.parse_dates, migration_sql.PARSE_DATES),
    (migration.normalize_products, migration_sql.NORMALIZE_PRODUCTS),
    (migration.explode_stock_history, migration_sql.EXPLODE_STOCK_HISTORY),
    (migration.explode_price_history, migration_sql.EXPLODE_PRICE_HISTORY),
    (lambda s, d: migration.quarantine_rows(s, d, write=False), migration_sql.QUARANTINE_ROWS),
    (migration.quarantine_rows, migration_sql.QUARANTINE_ROWS),
    (migration.warehouse_export, migration_sql.WAREHOUSE_EXPORT),
    (lambda s, d: migration.repair_audit_nulls(s, d, write=False), migration_sql.REPAIR_AUDIT_NULLS),
    (lambda s, d: migration.upsert_products(s, d, write=False), migration_sql.UPSERT_PRODUCTS),
    (lambda s, d: migration.migration_audit(s, d, write=False), migration_sql.MIGRATION_AUDIT),
    (lambda s, d: migration.migrate_documents_to_tables(s, d, write=False), migration_sql.MIGRATE_DOCUMENTS_TO_TABLES),
    (migration.migrate_documents_to_tables, migration_sql.MIGRATE_DOCUMENTS_TO_TABLES),
    (lambda s, d: migration.export_documents_to_warehouse(s, d, write=False),
     migration_sql.EXPORT_DOCUMENTS_TO_WAREHOUSE),
    (migration.reconcile_stores, migration_sql.RECONCILE_STORES),
    (history.product_documents, history_sql.PRODUCT_DOCUMENTS),
    (history.daily_sales, history_sql.DAILY_SALES),
    (history.daily_stock_movements, history_sql.DAILY_STOCK_MOVEMENTS),
    (history.daily_prices, history_sql.DAILY_PRICES),
    (history.daily_stock_snapshot, history_sql.DAILY_STOCK_SNAPSHOT),
    (history.latest_products, history_sql.LATEST_PRODUCTS),
    (history.backfill_dates, history_sql.BACKFILL_MAY_FIRST_WEEK),
    (history.stock_day_changes, history_sql.STOCK_DAY_CHANGES),
    (history.stock_consistency, history_sql.STOCK_CONSISTENCY),
    (lambda s, d: history.upsert_daily(s, d, write=False), history_sql.UPSERT_DAILY),
    (history.price_changes, history_sql.PRICE_CHANGES),
    (history.poll_price_changes, history_sql.POLL_PRICE_CHANGES),
    (history.stockout_days, history_sql.STOCKOUT_DAYS),
    (history.product_versions, history_sql.PRODUCT_VERSIONS),
    (history.discount_check, history_sql.DISCOUNT_CHECK),
    (history.promotion_lift, history_sql.PROMOTION_LIFT),
    (dashboard.list_products, dashboard_sql.LIST_PRODUCTS),
    (dashboard.search_products, dashboard_sql.SEARCH_SUA_TUOI),
    (dashboard.inventory_status, dashboard_sql.INVENTORY_STATUS),
    (dashboard.total_products, dashboard_sql.TOTAL_PRODUCTS),
    (dashboard.total_revenue, dashboard_sql.TOTAL_REVENUE),
    (dashboard.total_sold, dashboard_sql.TOTAL_SOLD),
    (dashboard.total_stock, dashboard_sql.TOTAL_STOCK),
    (dashboard.categories, dashboard_sql.CATEGORIES),
    (dashboard.revenue_by_category_period, dashboard_sql.REVENUE_BY_CATEGORY_WEEK),
    (dashboard.top_categories_other, dashboard_sql.TOP_CATEGORIES_OTHER),
    (dashboard.peak_period, dashboard_sql.PEAK_MONTH),
    (dashboard.sales_trend, dashboard_sql.SALES_TREND_MONTHLY),
    (dashboard.best_sellers, dashboard_sql.BEST_SELLERS),
    (dashboard.slow_sellers, dashboard_sql.SLOW_SELLERS),
    (dashboard.sales_summary, dashboard_sql.SALES_SUMMARY),
    (dashboard.category_analysis, dashboard_sql.CATEGORY_ANALYSIS),
    (dashboard.category_overview, dashboard_sql.CATEGORY_OVERVIEW),
    (dashboard.inventory_kpis, dashboard_sql.INVENTORY_KPIS),
    (dashboard.category_inventory_status, dashboard_sql.CATEGORY_INVENTORY_STATUS),
    (dashboard.stock_history_listing, dashboard_sql.STOCK_HISTORY_LISTING),
    (dashboard.price_history_listing, dashboard_sql.PRICE_HISTORY_LISTING),
    (dashboard.recent_prices, dashboard_sql.RECENT_PRICES),
    (dashboard.recent_stock_changes, dashboard_sql.RECENT_STOCK_CHANGES),
    (dashboard.price_change_activity, dashboard_sql.PRICE_CHANGE_ACTIVITY),
    (dashboard.stock_change_activity, dashboard_sql.STOCK_CHANGE_ACTIVITY),
    (dashboard.sales_kpis, dashboard_sql.SALES_KPIS),
    (dashboard.revenue_by_price_band, dashboard_sql.REVENUE_BY_PRICE_BAND),
    (dashboard.table_counts, dashboard_sql.TABLE_COUNTS),
    (dashboard.price_history_profile, dashboard_sql.PRICE_HISTORY_PROFILE),
    (dashboard.change_fingerprint, dashboard_sql.CHANGE_FINGERPRINT),
    (dashboard.orphan_history_rows, dashboard_sql.ORPHAN_HISTORY_ROWS),
    (dashboard.revenue_at_sale_price, dashboard_sql.REVENUE_AT_SALE_PRICE),
    (history.lost_sales, analysis_sql.LOST_SALES),
    (history.stock_balance, analysis_sql.STOCK_BALANCE),
    (history.late_poll_corrections, analysis_sql.LATE_POLL_CORRECTIONS),
    (history.price_index, analysis_sql.PRICE_INDEX),
    (history.price_elasticity, analysis_sql.PRICE_ELASTICITY),
    (history.unit_prices, analysis_sql.UNIT_PRICES),
    (history.consolidate_warehouse, analysis_sql.CONSOLIDATE_WAREHOUSE),
    (catalogue.delisted_products, analysis_sql.DELISTED_PRODUCTS),
    (catalogue.substitutes, analysis_sql.SUBSTITUTES),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_reference_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    failures = []
    for job, sql in REFERENCE:
        problem = diff(job(spark, data_dir), data_dir, sql)
        if problem:
            failures.append(f"{getattr(job, '__name__', job)}: {problem}")
    assert not failures, "\n".join(failures)
