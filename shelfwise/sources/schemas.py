"""Fixed schemas of the tables the jobs write and of the landed listing responses.

Written as Spark DDL and parsed on first use (parsing needs a running session).
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import types as T

_DDL = {
    "WAREHOUSE": (
        "id string, name string, stock_quantity double, total_sold double, price double, "
        "original_price double, promotion string, description string, date date, "
        "sales_history array<struct<date: date, sold_in_date: double>>, "
        "stock_history array<struct<date: date, stock_increased: double, stock_decreased: double>>, "
        "price_history array<struct<date: date, price: double, original_price: double>>"),
    "PRODUCT": (
        "product_id string, mongo_id string, original_id string, category string, name string, price bigint, "
        "promotion string, date timestamp_ntz, original_price bigint, stock_quantity bigint, total_sold bigint, "
        "created_at timestamp_ntz, updated_at timestamp_ntz"),
    "MIGRATION_LOG": (
        "migration_date timestamp_ntz, total_processed bigint, products_migrated bigint, stock_records bigint, "
        "price_records bigint, errors bigint, skipped_duplicates bigint, status string"),
    "OBSERVATION": (
        "product_id string, observed_at timestamp_ntz, seq bigint, received_at timestamp_ntz, category string, "
        "name string, price bigint, original_price bigint, stock_quantity bigint, total_sold bigint, "
        "promotion string, description string"),
    "LISTING_PAGE_ROW": (
        "fetch_id bigint, crawl_id bigint, slug string, page int, fetched_at timestamp_ntz, body string"),
    "PRODUCT_DOC": (
        "_id string, id string, product_id string, name string, category string, stock_quantity string, "
        "total_sold string, price string, original_price string, promotion string, description string, "
        "date string, sales_history string, stock_history string, price_history string"),
    "STOCK_SNAPSHOT": (
        "id bigint, product_id string, date date, stock_quantity bigint, created_at timestamp_ntz"),
    "STOCK_HISTORY": (
        "id bigint, product_id string, date timestamp_ntz, stock_increased bigint, stock_decreased bigint, "
        "note string, created_at timestamp_ntz"),
}


@lru_cache(maxsize=None)
def schema(name: str) -> T.StructType:
    return T._parse_datatype_string(_DDL[name])


def __getattr__(name: str) -> T.StructType:
    if name in _DDL:
        return schema(name)
    raise AttributeError(name)
