"""Jobs over the document-store export: cleaning, migration, warehouse export, product upserts."""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import ntz_literal
from shelfwise.operators import cleaning, merge, quality
from shelfwise.operators.rows import side_by_side
from shelfwise.sources import schemas
from shelfwise.sources.tables import (
    append_to_table, has_files, read_table, save_table, saved_table, table_of, table_path,
)

DEFAULT_NOW = "2025-06-01 00:00:00"


def _docs(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "product_docs")


def clean_numbers(spark, data_dir) -> DataFrame:
    """Dirty number and currency texts of the documents as whole numbers in [0, 2^63-1]."""
    return cleaning.clean_numbers(_docs(spark, data_dir))


def assign_product_ids(spark, data_dir) -> DataFrame:
    """Relational product id of every document (safe variant id or content hash, plus document id)."""
    return cleaning.assign_product_ids(_docs(spark, data_dir))


def parse_dates(spark, data_dir) -> DataFrame:
    """Document date texts read strictly as date-time, else date, else null."""
    return cleaning.parse_dates(_docs(spark, data_dir))


def normalize_products(spark, data_dir) -> DataFrame:
    """One relational product row per product id from the documents."""
    return cleaning.normalize_products(_docs(spark, data_dir))


def explode_stock_history(spark, data_dir) -> DataFrame:
    """Stock movement rows from the documents' embedded histories."""
    return cleaning.explode_stock_history(_docs(spark, data_dir))


def explode_price_history(spark, data_dir) -> DataFrame:
    """Price rows from the documents' embedded histories (missing dates take the document's)."""
    return cleaning.explode_price_history(_docs(spark, data_dir))


def _migration_parts(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (cleaning.normalize_products(docs), cleaning.explode_stock_history(docs),
            cleaning.explode_price_history(docs))


def _tagged_parts(docs: DataFrame, keep: bool = True) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Product, stock and price rows with a ``reject_reason`` (null when accepted), kept for reuse.

    Each feeds both its table and the quarantine, so the JSON work runs once;
    lost cached blocks are recomputed from the documents.
    """
    products, stock, prices = _migration_parts(docs)
    over = (F.col("stock_quantity") > cleaning.INT_MAX) | (F.col("total_sold") > cleaning.INT_MAX)
    products = products.withColumn("reject_reason", F.when(over, F.lit("out_of_range")))
    parts = (products, cleaning.tag_rejects(stock, "stock"), cleaning.tag_rejects(prices, "price"))
    return tuple(p.persist() for p in parts) if keep else parts


def _rejected(products: DataFrame, stock: DataFrame, prices: DataFrame) -> DataFrame:
    def rows(df: DataFrame, kind: str, position) -> DataFrame:
        return df.filter(F.col("reject_reason").isNotNull()).select(
            "mongo_id", F.lit(kind).alias("kind"), position.alias("position"), F.col("reject_reason").alias("reason"))
    return (rows(products, "product", F.lit(None).cast("int"))
            .unionByName(rows(stock, "stock", F.col("position")))
            .unionByName(rows(prices, "price", F.col("position"))))


def _accepted(df: DataFrame) -> DataFrame:
    return df.filter(F.col("reject_reason").isNull()).drop("reject_reason")


def _load(data_dir: str, products: DataFrame, stock: DataFrame, prices: DataFrame) -> dict[str, DataFrame]:
    """Save the accepted rows as the new three tables, and the rejects to quarantine."""
    return {
        "products": save_table(_accepted(products), table_of(data_dir, "product")),
        "stock": save_table(_accepted(stock), table_of(data_dir, "stock_history")),
        "prices": save_table(_accepted(prices), table_of(data_dir, "price_history")),
        "rejected": save_table(_rejected(products, stock, prices), table_of(data_dir, "migration_quarantine")),
    }


def quarantine_rows(spark, data_dir, write=True) -> DataFrame:
    """Rows the relational tables would refuse; the accepted rows are loaded to their tables."""
    products, stock, prices = _tagged_parts(_docs(spark, data_dir))
    if not write:
        return _rejected(products, stock, prices)
    saved = _load(data_dir, products, stock, prices)
    for df in (products, stock, prices):
        df.unpersist()
    return saved["rejected"]


def migrate_documents_to_tables(spark, data_dir, migration_date=DEFAULT_NOW, write=True) -> DataFrame:
    """Rebuild the three relational tables from every document and log one audit row.

    The tables are replaced whole (the run log keeps its rows);
    rejected rows go to a quarantine table with their reason.  The counts
    are read back from the written tables.
    """
    docs = _docs(spark, data_dir)
    products, stock, prices = _tagged_parts(docs)

    def count(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("bigint").alias(name))

    if write:
        ok_products, ok_stock, ok_prices, rejected = _load(data_dir, products, stock, prices).values()
    else:
        ok_products, ok_stock, ok_prices = _accepted(products), _accepted(stock), _accepted(prices)
        rejected = _rejected(products, stock, prices)
    run = side_by_side(count(docs, "total_processed"), count(ok_products, "products_migrated"),
                       count(ok_stock, "stock_records"), count(ok_prices, "price_records"),
                       count(rejected, "errors"))
    audit = run.select(
        ntz_literal(migration_date).alias("migration_date"),
        "total_processed", "products_migrated", "stock_records", "price_records", "errors",
        F.lit(0).cast("bigint").alias("skipped_duplicates"),
        F.when(F.col("errors") == 0, F.lit("SUCCESS")).otherwise(F.lit("PARTIAL")).alias("status"))
    if write:
        audit = spark.createDataFrame(audit.collect(), schemas.MIGRATION_LOG)
        append_to_table(audit, table_of(data_dir, "migration_log"))
        for df in (products, stock, prices):
            df.unpersist()
    return audit


def migration_audit(spark, data_dir, write=True) -> DataFrame:
    """Source document count beside the relational table counts, with the run status."""
    docs = _docs(spark, data_dir)
    rejected = _rejected(*_tagged_parts(docs, keep=False))
    audit = quality.migration_audit(docs, read_table(spark, data_dir, "products"),
                                    read_table(spark, data_dir, "stock_history"),
                                    read_table(spark, data_dir, "price_history"), rejected)
    if write:
        logged = audit.select(F.current_timestamp().cast("timestamp_ntz").alias("logged_at"), "*")
        append_to_table(logged, table_of(data_dir, "migration_audit_log"))
    return audit


def warehouse_export(spark, data_dir) -> DataFrame:
    """Documents as nested warehouse rows (floats, typed history arrays, one row per variant)."""
    return cleaning.warehouse_export(_docs(spark, data_dir))


def ensure_table(spark, data_dir, table=None) -> DataFrame:
    """Compare a warehouse table with the schema the exporter writes, column by column.

    Without ``table`` the data folder's warehouse table is checked; if there is
    none, the output table.  A catalog table that does not exist yet is created
    empty with the required schema, and then every column is ok.
    """
    if table is None and has_files(spark, table_path(data_dir, "warehouse_products")):
        return merge.ensure_table(spark, read_table(spark, data_dir, "warehouse_products").schema)
    table = table or table_of(data_dir, "warehouse_products")
    current = saved_table(spark, table)
    if current is None:
        current = save_table(spark.createDataFrame([], schemas.WAREHOUSE), table)
    return merge.ensure_table(spark, current.schema)


def export_documents_to_warehouse(spark, data_dir, write=True) -> DataFrame:
    """Merge the exported documents into the warehouse: matches replaced, new ids added, none deleted."""
    warehouse = read_table(spark, data_dir, "warehouse_products")
    merge.require_schema(warehouse.schema)
    merged = merge.merge_warehouse(warehouse, cleaning.warehouse_export(_docs(spark, data_dir)))
    if write:
        return merge.write_warehouse(merged, table_of(data_dir, "warehouse_products"))
    return merged


def upsert_products(spark, data_dir, now=DEFAULT_NOW, write=True) -> DataFrame:
    """Insert or update products from the documents, keeping creation time and original ids."""
    target = read_table(spark, data_dir, "products")
    merged = merge.upsert_products(target, cleaning.normalize_products(_docs(spark, data_dir)), now)
    if write:
        return save_table(merged, table_of(data_dir, "product"))
    return merged


def repair_audit_nulls(spark, data_dir, now=DEFAULT_NOW, write=True) -> DataFrame:
    """Fill missing audit times; the repaired table is written and the fill counts reported."""
    repaired = quality.repair_audit_nulls(read_table(spark, data_dir, "products"), now)
    if write:
        repaired = save_table(repaired, table_of(data_dir, "product_repair"))
        save_table(repaired.drop("created_filled", "updated_filled"), table_of(data_dir, "product"))
        save_table(quality.fill_counts(repaired), table_of(data_dir, "audit_fill_counts"))
    return repaired.select("product_id", "created_at", "updated_at", "created_filled", "updated_filled")


def reconcile_stores(spark, data_dir) -> DataFrame:
    """Products that the document store, the relational table and the warehouse hold, and where they disagree."""
    return quality.reconcile_stores(cleaning.normalize_products(_docs(spark, data_dir)),
                                    read_table(spark, data_dir, "products"),
                                    read_table(spark, data_dir, "warehouse_products"))
