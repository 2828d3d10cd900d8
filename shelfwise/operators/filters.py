"""The dashboard's filters: dates, category, name keyword and price band."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import labels
from shelfwise.functions.dates import in_date_range
from shelfwise.functions.text import contains_keyword

# Category filter values that mean "no category filter".
_ANY_CATEGORY = {None, labels.ALL_CATEGORIES}
_ANY_BAND = {None, "all"}


@dataclass(frozen=True)
class SalesFilter:
    """One filter choice of the dashboard; every field is optional."""

    start: object = None
    end: object = None
    category: str | None = None
    keyword: str | None = None
    band: str | None = None


def filter_dates(df: DataFrame, start=None, end=None, column: str = "date") -> DataFrame:
    """Inclusive calendar range on a timestamp column; either end may be open."""
    if start is None and end is None:
        return df
    return df.filter(in_date_range(F.col(column), start, end))


def category_condition(category: str | None, column: str = "category") -> Column:
    if category in _ANY_CATEGORY:
        return F.lit(True)
    return F.coalesce(F.col(column) == F.lit(category), F.lit(False))


def keyword_condition(keyword: str | None, column: str = "name") -> Column:
    if keyword is None or keyword == "":
        return F.lit(True)
    return contains_keyword(F.col(column), keyword)


def band_condition(band: str | None, column: str = "price") -> Column:
    if band in _ANY_BAND:
        return F.lit(True)
    if band not in ("low", "medium", "high"):
        raise ValueError(f"unknown price band {band!r}")
    return F.coalesce(labels.price_band(F.col(column)) == F.lit(band), F.lit(False))


def filter_category(df: DataFrame, category: str | None) -> DataFrame:
    return df.filter(category_condition(category))


def search_products(products: DataFrame, keyword: str) -> DataFrame:
    """Products whose name contains the keyword, ignoring case and accents."""
    return (products.filter(keyword_condition(keyword))
            .select("product_id", "name", "category", "price"))


def filter_price_band(df: DataFrame, band: str | None) -> DataFrame:
    return df.filter(band_condition(band))


def filter_products(products: DataFrame, f: SalesFilter, with_band: bool = False) -> DataFrame:
    """Products that pass the category, keyword and (optionally) price-band filters."""
    cond = category_condition(f.category) & keyword_condition(f.keyword)
    if with_band:
        cond = cond & band_condition(f.band)
    return products.filter(cond)


def list_products(products: DataFrame, category: str | None = None, keyword: str | None = None) -> DataFrame:
    """Seven product columns under the category and keyword filters, ordered by name."""
    return (products.filter(category_condition(category) & keyword_condition(keyword))
            .select("product_id", "name", "category", "price", "stock_quantity", "promotion", "date")
            .orderBy("name", "product_id"))


def inventory_status(products: DataFrame, status: str | None = None) -> DataFrame:
    """Each product's stock status, optionally keeping one status, ascending by stock."""
    out = products.select("product_id", "name", "stock_quantity", "price", "category",
                          labels.stock_status(F.col("stock_quantity")).alias("status"))
    if status is not None:
        out = out.filter(F.col("status") == F.lit(status))
    return out.orderBy(F.col("stock_quantity").asc_nulls_first(), "product_id")
