"""Join documents to a table that matches only some of them, without shuffling the rest.

The right side's join keys are hashed into a bitmap of bounded size, which is broadcast as a
prefilter. A document whose bit is unset has no match and skips the shuffle. The rest go through a
regular join, so a saturated bitmap (a few hundred million keys or more) affects performance but not
correctness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 32
# Each page is one 4 KiB Spark bitmap, which caps the broadcast at 64 MiB.
PAGE_BITS = 2**15
MAX_PAGES = 2**14


def sparse_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Compute ``rows.join(lookup, keys, how)`` for a ``left``, ``left_semi`` or ``left_anti`` join."""
    n_pages = min(lookup.count() * BITS_PER_KEY // PAGE_BITS + 1, MAX_PAGES)
    hash_sql = f"xxhash64({', '.join(keys)})"
    page = F.expr(f"pmod(shiftright({hash_sql}, 32), {n_pages})")
    bit_sql = f"pmod({hash_sql}, {PAGE_BITS})"
    by_page = lookup.groupBy(page.alias("bitmap_page"))
    bitmap = by_page.agg(F.expr(f"bitmap_construct_agg({bit_sql}) AS bitmap"))
    probed = rows.withColumn("bitmap_page", page).join(
        F.broadcast(bitmap), "bitmap_page", "left"
    )
    byte_sql = f"int(conv(hex(substring(bitmap, int({bit_sql} DIV 8) + 1, 1)), 16, 10))"
    may_match = F.expr(f"getbit({byte_sql}, int({bit_sql} % 8)) <=> 1")

    joined = probed.filter(may_match).select(rows.columns).join(lookup, keys, how)
    if how == "left_semi":
        return joined
    unmatched = probed.filter(~may_match).select(rows.columns)
    return joined.unionByName(unmatched, allowMissingColumns=True)
