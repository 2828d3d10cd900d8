"""Jobs over what the crawler lands: listing responses, the category list and landing pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import ntz_literal
from shelfwise.operators import assortment, cleaning, coverage, flatten, history, merge, nightly
from shelfwise.session import output_path
from shelfwise.sources import archive, categories, listing
from shelfwise.sources.tables import append_to_table, read_table, save_table, saved_table, table_of

DEFAULT_NOW = "2025-06-01 00:00:00"


def _pages(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "listing_pages")


def read_listing_pages(spark, data_dir) -> DataFrame:
    """Header fields (total, page, limit) and product count of every landed listing response."""
    return listing.read_listing_pages(_pages(spark, data_dir))


def triage_pages(spark, data_dir) -> DataFrame:
    """Status of every landed page (ok, empty, error, bad_json, after_end) and whether a retry superseded it."""
    return listing.triage_pages(_pages(spark, data_dir)).select(
        "fetch_id", "crawl_id", "slug", "page", "status", "superseded")


def flatten_variants(spark, data_dir) -> DataFrame:
    """One raw row per variant of every usable page, numbers as given."""
    return flatten.flatten_variants(_pages(spark, data_dir))


def promotion_last(spark, data_dir) -> DataFrame:
    """Promotion text of each listed product under the document loader's rule: the last gift decides."""
    return flatten.product_promotions(_pages(spark, data_dir), "last")


def promotion_joined(spark, data_dir) -> DataFrame:
    """Promotion text of each listed product under the snapshot loader's rule: all gift summaries joined."""
    return flatten.product_promotions(_pages(spark, data_dir), "joined")


def sanitize_observations(spark, data_dir, write=True) -> DataFrame:
    """Clean observations; rejected variants go to a quarantine table with their reason.

    Pages are parsed once: every variant is written with its reject reason,
    and the accepted observations and the quarantine are read from that copy.
    """
    pages = _pages(spark, data_dir)
    if not write:
        return flatten.sanitize_observations(pages)
    tagged = save_table(flatten.tagged_variants(pages), table_of(data_dir, "tagged_variants"))
    save_table(flatten.rejects_of(tagged), table_of(data_dir, "rejected_variants"))
    return flatten.accepted_of(tagged)


def ingest_counts(spark, data_dir) -> DataFrame:
    """Products listed and variants accepted per usable page, as the two loaders count them."""
    return flatten.ingest_counts(_pages(spark, data_dir))


def category_slugs(spark, data_dir) -> DataFrame:
    """Crawl slugs of the category list: https lines, last path segment."""
    return categories.category_slugs(read_table(spark, data_dir, "category_urls"))


def category_slugs_split(spark, data_dir) -> DataFrame:
    """Slugs of the category list taken as the text after the last '/'."""
    return categories.category_slugs_split(read_table(spark, data_dir, "category_urls"))


def listing_totals(spark, data_dir) -> DataFrame:
    """Advertised product count of each saved category landing page (102 when none is shown)."""
    return categories.listing_totals(read_table(spark, data_dir, "category_pages"))


def category_listing_totals(spark, data_dir) -> DataFrame:
    """Each listed category with the count on its newest saved landing page."""
    return categories.category_listing_totals(read_table(spark, data_dir, "category_urls"),
                                              read_table(spark, data_dir, "category_pages"))


def archive_pages(spark, data_dir, target_dir=None) -> DataFrame:
    """Archive every raw response unchanged by crawl date and slug; list what was archived."""
    target = target_dir or output_path(spark, data_dir, "archive", "listing_pages")
    return archive.archive_pages(_pages(spark, data_dir), target)


def crawl_pages_to_documents(spark, data_dir, write=True) -> DataFrame:
    """Fold every usable page into one product document per variant and write the document table.

    The observations extracted from the pages are written first: both the
    current values and the daily histories read them, and the JSON bodies
    are then parsed once.
    """
    obs = flatten.document_observations(_pages(spark, data_dir))
    if write:
        obs = save_table(obs, table_of(data_dir, "document_observations"))
    docs = history.product_documents(obs).select(
        "product_id", "name", "category", "price", "original_price", "stock_quantity", "total_sold",
        "promotion", "description", "date", "sales_history", "stock_history", "price_history")
    if write:
        return save_table(docs, table_of(data_dir, "product_documents"))
    return docs


def _upsert_by_key(spark, data_dir: str, table: str, updates: DataFrame, keys: list[str]) -> None:
    """Replace the rows of ``updates``' keys in an output table and add new keys."""
    name = table_of(data_dir, table)
    current = saved_table(spark, name)
    merged = updates if current is None else (
        current.join(updates.select(*keys), keys, "left_anti").unionByName(updates.select(*current.columns)))
    save_table(merged, name)


def crawl_pages_to_snapshots(spark, data_dir, now=DEFAULT_NOW, write=True) -> DataFrame:
    """Load usable pages into the snapshot loader's tables: one price row and one stock level per
    variant and day (the day's last observation), and the current products keyed by variant id.

    When writing, the sanitized observations are written once and every table
    is derived from that copy, so the page bodies are parsed a single time.
    """
    obs = flatten.sanitize_observations(_pages(spark, data_dir)).select(
        "product_id", "observed_at", F.struct("fetch_id", "product_pos", "variant_pos").alias("seq"),
        F.col("slug").alias("category"), "name", "price", "original_price", "stock_quantity", "total_sold",
        "promotion", "description")
    if write:
        obs = save_table(obs, table_of(data_dir, "snapshot_observations"))
    daily = history.last_of_day(obs, ("price", "original_price", "stock_quantity"))
    if write:
        stamp = ntz_literal(now)
        latest = history.latest_products(obs).withColumn("date", F.to_date("observed_at")).drop("observed_at", "seq")
        table = table_of(data_dir, "snapshot_product")
        current = saved_table(spark, table)
        target = current if current is not None else latest.limit(0).select(
            "*", stamp.alias("created_at"), stamp.alias("updated_at"))
        merged = merge.upsert_rows_keep_created(target, latest, "product_id", now)
        save_table(merged, table)
        _upsert_by_key(spark, data_dir, "snapshot_price_history",
                       daily.select("product_id", "date", "price", "original_price"), ["product_id", "date"])
        _upsert_by_key(spark, data_dir, "snapshot_stock", daily.select("product_id", "date", "stock_quantity"),
                       ["product_id", "date"])
    return daily.select("product_id", "date", "price", "original_price", "stock_quantity")


def crawl_coverage(spark, data_dir) -> DataFrame:
    """How much of each category every crawl run captured, and which pages to fetch again."""
    slugs = categories.category_slugs(read_table(spark, data_dir, "category_urls"))
    return coverage.crawl_coverage(_pages(spark, data_dir), slugs)


def crawl_to_warehouse(spark, data_dir, target=None) -> DataFrame:
    """The nightly load: fold crawled pages into the stored documents, then merge those into the warehouse.

    Documents and warehouse are catalog tables whose names start with ``target``.
    The first run starts them from the exported documents and the warehouse table
    of ``data_dir``; later runs continue from what the run before wrote.

    All observations loaded so far are kept beside the documents they started
    from and folded together, so a second crawl of a day, or pages that arrive
    late, give the same documents as if everything had been loaded at once.
    """
    target = target or table_of(data_dir, "nightly")
    first_name, loaded_name, warehouse_name = (f"{target}_{t}" for t in ("first_documents", "loaded_observations", "warehouse"))
    first, loaded, warehouse = (saved_table(spark, name) for name in (first_name, loaded_name, warehouse_name))
    if warehouse is None:
        warehouse = read_table(spark, data_dir, "warehouse_products")
    merge.require_schema(warehouse.schema)
    if first is None:
        first = save_table(cleaning.stored_documents(read_table(spark, data_dir, "product_docs")), first_name)
    obs = flatten.document_observations(_pages(spark, data_dir))
    append_to_table(obs if loaded is None else obs.subtract(loaded), loaded_name)
    documents = save_table(nightly.fold_observations(first, spark.table(loaded_name)), f"{target}_documents")
    merged = merge.merge_warehouse(warehouse, documents.drop("last_counter"))
    return merge.write_warehouse(merged, warehouse_name)


def delisted_products(spark, data_dir) -> DataFrame:
    """Stored products that later complete crawls of their category no longer list."""
    return assortment.delisted_products(_pages(spark, data_dir), read_table(spark, data_dir, "products"))


def substitutes(spark, data_dir) -> DataFrame:
    """For every product out of stock, the three most similar ones of its category that are in stock."""
    return assortment.substitutes(read_table(spark, data_dir, "products"))
