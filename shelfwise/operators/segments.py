"""Price segmentation: k-means on standardized price and stock, segments named by mean price.

Features come from one aggregation of the sales per product joined to the
products; the mean and population deviation are a one-row aggregate joined
back, so no statistic passes through the driver.  Fitting uses MLlib's
distributed k-means; only the k cluster centres (k = 3) are seen by the
driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import labels
from shelfwise.operators.filters import SalesFilter, filter_products
from shelfwise.operators.reports import sales_per_product
from shelfwise.operators.rows import with_one_row
from shelfwise.session import checkpoint_root

FEATURES = ("price_z", "stock_z")


def segment_features(stock_history: DataFrame, products: DataFrame, f: SalesFilter = SalesFilter()) -> DataFrame:
    """Priced products with all-time units sold and z-scores of price and stock (deviation 0 → 1)."""
    prods = (filter_products(products, f)
             .filter((F.col("price") > 0) & F.col("stock_quantity").isNotNull())
             .select("product_id", "name", "price", "stock_quantity"))
    units = sales_per_product(stock_history).select("product_id", "units")
    rows = prods.join(units, "product_id", "left").withColumn("units", F.coalesce("units", F.lit(0)).cast("bigint"))
    stats = rows.agg(F.avg("price").alias("mp"), F.stddev_pop("price").alias("sp"),
                     F.avg("stock_quantity").alias("ms"), F.stddev_pop("stock_quantity").alias("ss"))

    def z(col: str, mean: str, dev: str) -> Column:
        d = F.when(F.col(dev) == 0, F.lit(1.0)).otherwise(F.col(dev))
        return (F.col(col) - F.col(mean)) / d

    return with_one_row(rows, stats).select(
        "product_id", "name", "price", "stock_quantity", "units",
        z("price", "mp", "sp").alias("price_z"), z("stock_quantity", "ms", "ss").alias("stock_z"))


def _nearest(centers: list[tuple[float, float]]) -> Column:
    """Index of the nearest centre (the lowest index wins a tie)."""
    dist = [(F.col("price_z") - cx) ** 2 + (F.col("stock_z") - cy) ** 2 for cx, cy in centers]
    expr = F.lit(len(centers) - 1)
    for i in range(len(centers) - 2, -1, -1):
        closer = F.lit(True)
        for j in range(i + 1, len(centers)):
            closer = closer & (dist[i] <= dist[j])
        for j in range(i):
            closer = closer & (dist[i] < dist[j])
        expr = F.when(closer, F.lit(i)).otherwise(expr)
    return expr


def fit_segments(features: DataFrame, k: int = 3, starts: int = 10, seed: int = 42,
                 parallelism: int = 10) -> DataFrame:
    """Assign each product to one of ``k`` clusters; best of ``starts`` MLlib fits by cost.

    The fits are independent, so up to ``parallelism`` of them run as
    concurrent Spark jobs (as MLlib's own model-selection tools do).  The best
    fit is then iterated (assign to the nearest centre, recompute the means)
    until no product changes its cluster, so every product ends nearest to its
    own cluster's mean point.
    """
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(features).persist()
    try:
        def fit(start: int) -> tuple[float, int, list[tuple[float, float]]]:
            model = KMeans(k=k, seed=seed + start, maxIter=30, featuresCol="features").fit(assembled)
            return (model.summary.trainingCost, start,
                    [tuple(float(x) for x in c) for c in model.clusterCenters()])

        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, starts))) as pool:
            fits = list(pool.map(fit, range(starts)))
        centers = min(fits)[2]
        while True:
            assigned = features.withColumn("cluster", _nearest(centers))
            means = {r["cluster"]: (r["cx"], r["cy"]) for r in assigned.groupBy("cluster").agg(
                F.avg("price_z").alias("cx"), F.avg("stock_z").alias("cy")).collect()}
            moved = [means.get(i, centers[i]) for i in range(k)]
            changes = features.filter(_nearest(moved) != _nearest(centers)).limit(1).count()
            centers = moved
            if not changes:
                break
        return features.withColumn("cluster", _nearest(centers))
    finally:
        assembled.unpersist()


def name_segments(assigned: DataFrame) -> DataFrame:
    """Name clusters by ascending mean price: low, middle, high (k-row lookup, broadcast)."""
    ranked = (assigned.groupBy("cluster").agg(F.avg("price").alias("mean_price"))
              .orderBy("mean_price", "cluster").collect())
    names = {r["cluster"]: labels.SEGMENT_NAMES[i] for i, r in enumerate(ranked)}
    mapping = F.create_map(*[x for c, n in names.items() for x in (F.lit(c), F.lit(n))])
    return assigned.withColumn("segment", mapping[F.col("cluster")])


def price_segments(features: DataFrame, min_rows: int = 3) -> DataFrame:
    """Three named price segments; no rows when there are fewer than ``min_rows`` products.

    The features are checkpointed to the shared folder first: the fits, the
    refinement rounds and the naming all read them, and a written copy
    survives lost executors without recomputing the join behind them.
    """
    checkpoint_root(features.sparkSession)
    features = features.checkpoint(eager=True)
    if features.limit(min_rows).count() < min_rows:
        return features.limit(0).withColumn("segment", F.lit(None).cast("string")).select(
            "product_id", "name", "price", "stock_quantity", "units", "segment")
    return name_segments(fit_segments(features)).select(
        "product_id", "name", "price", "stock_quantity", "units", "segment")


def segment_summary(segments: DataFrame) -> DataFrame:
    """Per segment: named products, units and share of all units (three rows at most)."""
    per = segments.groupBy("segment").agg(
        F.count("name").cast("bigint").alias("product_count"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"))
    total = per.agg(F.sum("units").alias("all_units"))
    return with_one_row(per, total).select(
        "segment", "product_count", "units",
        F.when(F.col("all_units") == 0, F.lit(None)).otherwise(
            F.col("units") * 100.0 / F.col("all_units")).alias("share_pct"))
