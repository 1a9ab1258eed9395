"""Comparing two editions of a ranked list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def list_entries(rows: DataFrame, keys: Sequence[str], position: str, values: Sequence[str]) -> DataFrame:
    """One row for each entry of a list, at its first position.

    Repeated dimension rows put an entry into several positions; its ``values`` are the same in all.
    """
    return rows.groupBy(*keys).agg(F.min(position).alias("position"), *(F.min(v).alias(v) for v in values))


def changed_entries(old: DataFrame, new: DataFrame, keys: Sequence[str], prefixes: tuple[str, str] = ("old", "new")) -> DataFrame:
    """Entries that only one list has, or for which any value differs.

    Both have the ``keys``, which are unique and never null, and the same other columns. Returns the
    keys, ``change`` (entered, left or changed) and every other column once for each list.
    """
    values = [c for c in new.columns if c not in keys]
    sides = [df.select(*keys, *(F.col(v).alias(f"{p}_{v}") for v in values), F.lit(True).alias(f"in_{p}"))
             for df, p in zip((old, new), prefixes)]
    before, after = prefixes
    change = F.when(F.col(f"in_{before}").isNull(), "entered").when(F.col(f"in_{after}").isNull(), "left")
    for v in values:
        change = change.when(~F.col(f"{before}_{v}").eqNullSafe(F.col(f"{after}_{v}")), "changed")
    return (sides[0].join(sides[1], list(keys), "full").withColumn("change", change).filter("change is not null")
            .select(*keys, "change", *(f"{p}_{v}" for v in values for p in prefixes)))
