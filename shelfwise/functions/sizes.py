"""Package sizes written in product names, such as '180ML', '1,5 lít' or 'lốc 4'."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Each unit in names with the unit it is compared in, and how many make one of that.
UNITS = {"kg": ("kg", 1), "g": ("kg", 1000), "lít": ("l", 1), "l": ("l", 1), "ml": ("l", 1000)}
PACK_WORDS = ("lốc", "thùng")


def in_any_form(word: str) -> str:
    """A pattern for ``word`` with its accents composed, decomposed or composed in part."""
    def letter(c: str) -> str:
        marks = unicodedata.normalize("NFD", c)
        forms = {unicodedata.normalize("NFC", marks[:k]) + marks[k:] for k in range(1, len(marks) + 1)}
        return f"(?:{'|'.join(sorted(forms))})" if len(forms) > 1 else c

    return "".join(letter(c) for c in unicodedata.normalize("NFC", word))


_ENDS = r"(?![\p{L}\p{M}\p{N}])"
_UNIT = f"({'|'.join(in_any_form(u) for u in sorted(UNITS, key=len, reverse=True))}){_ENDS}"
_SIZE = rf"(?iuU)(?<![\p{{N}}.,])([0-9]++)(?:[.,]([0-9]++))?\s*{_UNIT}"
_PACKS = (rf"(?iuU)(?<![\p{{L}}\p{{M}}\p{{N}}])(?:{'|'.join(map(in_any_form, PACK_WORDS))})\s+"
          rf"([0-9]++)(?![.,][0-9])(?!\s*{_UNIT})")


def package_size(name: Column) -> Column:
    """The size of a package, or null if ``name`` states none: struct of unit ('kg' or 'l'), quantity and per_unit.

    ``quantity / per_unit`` is the amount in that unit, all packs of a bundle
    together.  Both are whole numbers, so that amounts compare exactly.
    """
    def all_of(group: int) -> Column:
        return F.regexp_extract_all(name, F.lit(_SIZE), F.lit(group))

    def size(whole: Column, decimals: Column, unit: Column) -> Column:
        unit = F.lower(unit)
        per_unit = F.when(unit.isin("g", "ml"), 1000).otherwise(1)
        scale = F.rpad(F.lit("1"), F.length(decimals) + 1, "0").try_cast("decimal(38,0)")
        return F.struct(F.when(unit.isin("kg", "g"), "kg").otherwise("l").alias("unit"),
                        F.concat(whole, decimals).try_cast("decimal(19,0)").alias("quantity"), (per_unit * scale).cast("decimal(19,0)").alias("per_unit"))

    sizes = F.transform(F.arrays_zip(all_of(1).alias("whole"), all_of(2).alias("decimals"), all_of(3).alias("unit")),
                        lambda s: size(s["whole"], s["decimals"], s["unit"]))
    first = F.try_element_at(F.filter(sizes, lambda s: s["quantity"] > 0), F.lit(1))
    packs = F.try_element_at(F.filter(F.transform(F.regexp_extract_all(name, F.lit(_PACKS), F.lit(1)), lambda n: n.try_cast("int")), lambda n: n > 0), F.lit(1))
    return F.when(first.isNotNull(), F.struct(
        first["unit"].alias("unit"), (first["quantity"] * F.coalesce(packs, F.lit(1))).alias("quantity"), first["per_unit"].alias("per_unit")))
