"""Label values shown to the shop's staff, kept in the shop's language (Vietnamese)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Promotion texts: no promotion at all, and a gift whose promotion has no summary.
NO_PROMOTION = "Không có khuyến mãi"
UNNAMED_PROMOTION = "Khuyến mãi"

# Default variant names: the name key is missing, or it is null or empty.
NAME_MISSING = "Unknown Product"
NAME_EMPTY = "Unknown"

# Stock status, from empty to well stocked: out of stock, nearly out, low stock, good stock.
OUT_OF_STOCK = "Hết hàng"
NEARLY_OUT = "Sắp hết"
LOW_STOCK = "Tồn kho thấp"
GOOD_STOCK = "Tồn kho tốt"

# Filter value meaning "every category", and the bucket for categories outside the top ones.
ALL_CATEGORIES = "Tất cả"
OTHER_CATEGORY = "Khác"

# Price segments in ascending mean price: low, middle and high price.
SEGMENT_NAMES = ("Giá thấp", "Giá trung", "Giá cao")

# Stock thresholds of the inventory status: at most 10 is nearly out, at most 50 is low.
NEARLY_OUT_MAX = 10
LOW_STOCK_MAX = 50

# Price bands in whole dong: below 31,500 is low, 31,500 to 75,000 inclusive medium, above high.
BAND_LOW_BELOW = 31500
BAND_HIGH_ABOVE = 75000


def stock_status(stock: Column) -> Column:
    """Inventory status of a stock level; a null level counts as well stocked."""
    return (F.when(stock == 0, F.lit(OUT_OF_STOCK))
            .when(stock <= NEARLY_OUT_MAX, F.lit(NEARLY_OUT))
            .when(stock <= LOW_STOCK_MAX, F.lit(LOW_STOCK))
            .otherwise(F.lit(GOOD_STOCK)))


def price_band(price: Column) -> Column:
    """'low', 'medium' or 'high'; null for a null price."""
    return (F.when(price < BAND_LOW_BELOW, F.lit("low"))
            .when(price <= BAND_HIGH_ABOVE, F.lit("medium"))
            .when(price > BAND_HIGH_ABOVE, F.lit("high")))
