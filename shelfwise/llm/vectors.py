"""Embedding vectors as whole numbers, so that products and distances are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

SCALE = 256


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vectors`` with ``vector``, each component x of ``embedding`` as floor(scale * x), in its place.

    Rows with a null vector or a null, infinite or undefined component are left out.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return vectors.filter(F.col("embedding").isNotNull() & sound).select(*[c for c in vectors.columns if c not in ("embedding", "vector")], whole.alias("vector"))
