"""Price segments: the k-means laws hold and segments are named in price order."""

import math

from shelfwise.operators import segments
from shelfwise.operators.filters import SalesFilter


def test_segment_laws(spark, sf001):
    stock = spark.read.parquet(f"{sf001}/stock_history.parquet")
    products = spark.read.parquet(f"{sf001}/products.parquet")
    features = segments.segment_features(stock, products)
    rows = segments.price_segments(features).join(features.select("product_id", "price_z", "stock_z"),
                                                  "product_id").collect()
    assert len(rows) == features.count()
    names = {r.segment for r in rows}
    assert names == {"Giá thấp", "Giá trung", "Giá cao"}
    means = {}
    for n in names:
        members = [r for r in rows if r.segment == n]
        means[n] = (sum(r.price_z for r in members) / len(members), sum(r.stock_z for r in members) / len(members),
                    sum(r.price for r in members) / len(members))
    for r in rows:
        own = math.dist((r.price_z, r.stock_z), means[r.segment][:2])
        assert all(own <= math.dist((r.price_z, r.stock_z), m[:2]) + 1e-9 for m in means.values())
    assert means["Giá thấp"][2] < means["Giá trung"][2] < means["Giá cao"][2]
    summary = segments.segment_summary(segments.price_segments(features)).collect()
    assert sum(r.units for r in summary) == sum(r.units for r in features.collect())


def test_fewer_than_three_products_give_no_segments(spark):
    products = spark.createDataFrame([("a", "A", "c", 1000, 5), ("b", "B", "c", 2000, 6)],
                                     "product_id string, name string, category string, price bigint, "
                                     "stock_quantity bigint")
    stock = spark.createDataFrame([], "product_id string, date timestamp_ntz, stock_decreased bigint")
    features = segments.segment_features(stock, products, SalesFilter())
    assert segments.price_segments(features).count() == 0
