"""Jobs over the poll feed: daily histories, current state, documents, snapshot checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators import (
    approx, cleaning, corrections, history, losses, merge, price_levels, pricing, quality, replenishment,
)
from shelfwise.session import output_path
from shelfwise.sources.tables import read_table, save_table, table_of

# Clock used when a job stamps rows it writes (the loaders' run time).
DEFAULT_NOW = "2025-06-01 00:00:00"


def daily_sales(spark, data_dir) -> DataFrame:
    """Units sold per variant and day from the cumulative counter (dips and resets tolerated)."""
    return history.daily_sales(read_table(spark, data_dir, "observations"))


def daily_stock_movements(spark, data_dir, carry_overnight=False) -> DataFrame:
    """Stock rises and falls per variant and day, between polls of the same day."""
    return history.daily_stock_movements(read_table(spark, data_dir, "observations"), carry_overnight)


def daily_prices(spark, data_dir) -> DataFrame:
    """Last price and original price of each variant on each polled day."""
    return history.daily_prices(read_table(spark, data_dir, "observations"))


def daily_stock_snapshot(spark, data_dir) -> DataFrame:
    """Last stock level of each variant on each polled day."""
    return history.daily_stock_snapshot(read_table(spark, data_dir, "observations"))


def latest_products(spark, data_dir) -> DataFrame:
    """Current state of every variant: all fields of its last poll."""
    return history.latest_products(read_table(spark, data_dir, "observations"))


def product_documents(spark, data_dir) -> DataFrame:
    """One nested document per variant: current state plus date-ordered daily histories."""
    return history.product_documents(read_table(spark, data_dir, "observations"))


def backfill_dates(spark, data_dir, start="2025-05-01", end="2025-05-07") -> DataFrame:
    """The present catalogue stamped on every date of a range."""
    return history.backfill_dates(read_table(spark, data_dir, "observations"), start, end)


def stock_day_changes(spark, data_dir, as_of="2025-05-31", days=7, product_id=None) -> DataFrame:
    """Day-over-day stock change and percent change per variant over the last days of the snapshot."""
    return quality.stock_day_changes(read_table(spark, data_dir, "stock_snapshot"), as_of, days, product_id)


def stock_consistency(spark, data_dir, ids=None) -> DataFrame:
    """Current stock of each variant, or of the variants in ``ids``, against its newest stored snapshot."""
    obs, snapshot = read_table(spark, data_dir, "observations"), read_table(spark, data_dir, "stock_snapshot")
    if ids is not None:
        obs, snapshot = (df.filter(F.col("product_id").isin(list(ids))) for df in (obs, snapshot))
    return quality.stock_consistency(history.current_stock(obs), snapshot)


def upsert_daily(spark, data_dir, now=DEFAULT_NOW, write=True) -> DataFrame:
    """Merge the day's last polled levels into the snapshot; write the changed date partitions."""
    snapshot = read_table(spark, data_dir, "stock_snapshot")
    updates = history.daily_stock_snapshot(read_table(spark, data_dir, "observations"))
    if not write:
        return merge.upsert_daily(snapshot, updates, now)
    updates = save_table(updates, table_of(data_dir, "stock_snapshot_updates"))
    touched, others = merge.split_by_touched_dates(snapshot, updates)
    changed = save_table(merge.upsert_daily(touched, updates, now), table_of(data_dir, "stock_snapshot_merge"))
    others = others.withColumn("action", F.lit("kept")).select(*changed.columns)
    merge.write_changed_dates(changed.drop("action"), others.drop("action"),
                              output_path(spark, data_dir, "stock_snapshot"))
    merged = changed.unionByName(others)
    save_table(merge.upsert_report(merged), table_of(data_dir, "stock_snapshot_upsert_report"))
    return merged


def merge_warehouse(spark, data_dir, write=True) -> DataFrame:
    """Merge poll-derived documents into the warehouse table, checking its schema first."""
    warehouse = read_table(spark, data_dir, "warehouse_products")
    merge.require_schema(warehouse.schema)
    docs = history.product_documents(read_table(spark, data_dir, "observations"))
    merged = merge.merge_warehouse(warehouse, merge.documents_as_warehouse_rows(docs))
    if write:
        return merge.write_warehouse(merged, table_of(data_dir, "warehouse_products"))
    return merged


def approx_daily_distinct_variants(spark, data_dir) -> DataFrame:
    """Approximate distinct variants polled per day (HyperLogLog)."""
    return approx.daily_distinct_variants(read_table(spark, data_dir, "observations"))


def approx_price_quantiles_by_category(spark, data_dir) -> DataFrame:
    """Poll count and approximate median and 90th-percentile price per category."""
    return approx.price_quantiles_by_category(read_table(spark, data_dir, "observations"))


def price_changes(spark, data_dir) -> DataFrame:
    """Days on which a variant's closing price or original price changed, with old and new values."""
    return history.price_changes(read_table(spark, data_dir, "observations"))


def stockout_days(spark, data_dir) -> DataFrame:
    """Recorded days and days out of stock per variant and month."""
    return quality.stockout_days(read_table(spark, data_dir, "stock_snapshot"))


def poll_price_changes(spark, data_dir) -> DataFrame:
    """Every poll whose price or original price differs from the variant's previous poll."""
    return history.poll_price_changes(read_table(spark, data_dir, "observations"))


def product_versions(spark, data_dir) -> DataFrame:
    """Versions of each variant's category, name and promotion with their time spans."""
    return pricing.product_versions(read_table(spark, data_dir, "observations"))


def discount_check(spark, data_dir) -> DataFrame:
    """Advertised price cuts against the lowest price of the 30 days before."""
    return pricing.discount_check(read_table(spark, data_dir, "observations"))


def promotion_lift(spark, data_dir) -> DataFrame:
    """Units sold under each promotion against the same variants' days without one."""
    return pricing.promotion_lift(read_table(spark, data_dir, "observations"))


def reorder_plan(spark, data_dir, as_of="2025-05-17") -> DataFrame:
    """Sales forecast for the two weeks after a date, and the units to reorder."""
    return replenishment.reorder_plan(read_table(spark, data_dir, "observations"), as_of)


def late_poll_corrections(spark, data_dir) -> DataFrame:
    """Daily figures that were wrong when the day ended because polls arrived late, as published and as corrected."""
    return corrections.late_poll_corrections(read_table(spark, data_dir, "observations"))


def lost_sales(spark, data_dir) -> DataFrame:
    """Units and revenue each variant probably lost while it was out of stock."""
    return losses.lost_sales(read_table(spark, data_dir, "observations"))


def stock_balance(spark, data_dir) -> DataFrame:
    """Monthly stock movements of each variant against its sold counter, with what left the shelf unsold."""
    return losses.stock_balance(read_table(spark, data_dir, "observations"))


def price_index(spark, data_dir) -> DataFrame:
    """Weekly price index per category over the variants priced in both weeks."""
    return price_levels.price_index(read_table(spark, data_dir, "observations"))


def price_elasticity(spark, data_dir) -> DataFrame:
    """How strongly weekly sales of each category's variants answer to their own price changes."""
    return pricing.price_elasticity(read_table(spark, data_dir, "observations"))


def unit_prices(spark, data_dir) -> DataFrame:
    """Price per kilogram or litre from the package size in the name, ranked within the category."""
    return price_levels.unit_prices(history.latest_products(read_table(spark, data_dir, "observations")))


def consolidate_warehouse(spark, data_dir, write=True) -> DataFrame:
    """Rebuild the warehouse table from its old copy, the stored documents and the polls, keeping every recorded day."""
    warehouse = read_table(spark, data_dir, "warehouse_products")
    merge.require_schema(warehouse.schema)
    polled = merge.documents_as_warehouse_rows(history.product_documents(read_table(spark, data_dir, "observations")))
    exported = cleaning.warehouse_export(read_table(spark, data_dir, "product_docs"))
    merged = merge.consolidate_warehouse([warehouse, exported, polled])
    if write:
        return merge.write_warehouse(merged, table_of(data_dir, "warehouse_products"))
    return merged
