"""Helpers over semi-structured JSON held as Spark's VARIANT type.

VARIANT keeps the difference between a missing key (SQL NULL from
``try_variant_get``) and a JSON ``null`` (a variant null), which typed
``from_json`` reading loses, and it survives arrays that mix objects with
other values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.numbers import clamp_to_long, clean_number, decimal_text_to_double

_NUMBER_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def parse(text: Column) -> Column:
    """JSON text as a variant; null for bad JSON."""
    return F.try_parse_json(text)


def get(v: Column, path: str) -> Column:
    """The value at ``path`` as a variant: SQL NULL if absent, a variant null if JSON null."""
    return F.try_variant_get(v, path, "variant")


def kind(v: Column) -> Column:
    """Type name of a variant value, such as ``OBJECT<...>``, ``STRING`` or ``BIGINT``."""
    return F.schema_of_variant(v)


def is_present(v: Column, path: str) -> Column:
    return get(v, path).isNotNull()


def is_json_null(v: Column) -> Column:
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def is_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def is_string(v: Column) -> Column:
    return F.coalesce(kind(v) == "STRING", F.lit(False))


def as_string(v: Column) -> Column:
    """The value as text if it is a JSON string, else null."""
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def as_double(v: Column) -> Column:
    return F.try_variant_get(v, "$", "double")


def array_of(v: Column) -> Column:
    """The value as ``array<variant>``, or null if it is not an array."""
    return F.try_variant_get(v, "$", "array<variant>")


def unwrap_array(text: Column) -> Column:
    """A JSON array, or a JSON string whose content is one; null otherwise (bad JSON included)."""
    v = parse(text)
    inner = F.when(is_string(v), parse(F.try_variant_get(v, "$", "string"))).otherwise(v)
    return array_of(inner)


def whole_amount(v: Column, v_kind: Column | None = None) -> Column:
    """An amount as a non-negative integer: JSON numbers rounded half to even, texts cleaned
    like dirty number columns, anything else (null, booleans, lists, objects) 0.

    ``v_kind`` may carry ``kind(v)`` computed in an earlier projection, so the
    type is read once per value.
    """
    k = v_kind if v_kind is not None else kind(v)
    return (F.when(F.coalesce(k.rlike(_NUMBER_KINDS), F.lit(False)), clamp_to_long(as_double(v)))
            .when(F.coalesce(k == "STRING", F.lit(False)), clean_number(F.try_variant_get(v, "$", "string")))
            .otherwise(F.lit(0).cast("bigint")))


def whole_number(v: Column) -> Column:
    """A JSON number without its fraction; null for anything else."""
    return F.when(F.coalesce(kind(v).rlike(_NUMBER_KINDS), F.lit(False)), F.try_variant_get(v, "$", "bigint"))


def decimal_value(v: Column, v_kind: Column | None = None) -> Column:
    """A JSON number, or text holding a signed decimal number, as double; else null."""
    k = v_kind if v_kind is not None else kind(v)
    return (F.when(F.coalesce(k.rlike(_NUMBER_KINDS), F.lit(False)), as_double(v))
            .when(F.coalesce(k == "STRING", F.lit(False)),
                  decimal_text_to_double(F.try_variant_get(v, "$", "string"))))
