"""Leaderboard ranking: dense ranks, unique positions and top-N cuts.

Two rank columns are produced everywhere: a dense rank of the metric (equal
values share a rank, no gaps) and a unique position ordered by the metric
descending, then by a key ascending.

Plans are chosen so that no step holds a whole period in one task:

* a capped global top-N is ``orderBy(...).limit(n)``, which Spark runs as a
  per-partition top-N followed by a merge of at most ``n`` rows per partition,
  and the two ranks are then computed over those ``n`` rows only;
* a capped top-N per period uses ``row_number``/``dense_rank <= n`` over a
  window partitioned by the period, which Spark prunes to ``n`` rows per
  period inside every map task before the shuffle;
* an uncapped ranking sorts globally (range partitioning spreads even one hot
  period or one huge tie group over many tasks), ranks the rows inside each
  sorted partition and adds what the partitions before it hold, from one
  summary row per partition and period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import checkpoint_root


def _as_list(cols: str | Sequence[str] | None) -> list[str]:
    if cols is None:
        return []
    return [cols] if isinstance(cols, str) else list(cols)


def _order(metric: str, key: str | Sequence[str]) -> list[Column]:
    """Metric descending, then the key column(s) ascending (NULLs first)."""
    return [F.col(metric).desc(), *[F.col(k).asc_nulls_first() for k in _as_list(key)]]


def top_n_exact(df: DataFrame, metric: str, key: str, n: int, partition_by=None,
                ties: str = "shared", rank_name: str = "dense_rank",
                position_name: str = "row_num") -> DataFrame:
    """At most ``n`` rows (per period) with both rank columns.

    ``ties="shared"`` lets equal metrics share a dense rank; ``"broken"``
    makes the rank equal the position.  Ranks computed on the kept prefix equal
    those over all rows, because a prefix of the order carries its own ranks.
    """
    if ties not in ("shared", "broken"):
        raise ValueError("ties must be 'shared' or 'broken'")
    if n < 1:
        raise ValueError("n must be positive")
    parts = _as_list(partition_by)
    if parts:
        w = Window.partitionBy(*parts).orderBy(*_order(metric, key))
        kept = (df.withColumn(position_name, F.row_number().over(w))
                .filter(F.col(position_name) <= n))
    else:
        kept = df.orderBy(*_order(metric, key)).limit(n)
        w = Window.orderBy(*_order(metric, key))
        kept = kept.withColumn(position_name, F.row_number().over(w))
    if ties == "broken":
        return kept.withColumn(rank_name, F.col(position_name))
    wd = Window.partitionBy(*parts).orderBy(F.col(metric).desc())
    return kept.withColumn(rank_name, F.dense_rank().over(wd))


def top_n_with_ties(df: DataFrame, metric: str, key: str, n: int | None = None,
                    partition_by=None, rank_name: str = "dense_rank",
                    position_name: str = "row_num") -> DataFrame:
    """Every row in the top ``n`` dense ranks (possibly more than ``n`` rows).

    ``n=None`` means no cap and ranks every row with :func:`rank_all`.
    """
    if n is None:
        return rank_all(df, metric, key, partition_by, rank_name, position_name)
    if n < 1:
        raise ValueError("n must be positive")
    parts = _as_list(partition_by)
    wd = Window.partitionBy(*parts).orderBy(F.col(metric).desc())
    kept = df.withColumn(rank_name, F.dense_rank().over(wd)).filter(F.col(rank_name) <= n)
    w = Window.partitionBy(*parts).orderBy(*_order(metric, key))
    return kept.withColumn(position_name, F.row_number().over(w))


def rank_all(df: DataFrame, metric: str, key: str, partition_by=None,
             rank_name: str = "dense_rank", position_name: str = "row_num") -> DataFrame:
    """Dense rank and unique position of every row, with no cap.

    The globally sorted rows are checkpointed to the shared checkpoint folder
    so that every later step sees the same partition layout, also after an
    executor is lost.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = _as_list(partition_by)
    sorted_rows = (df.orderBy(*[F.col(p).asc() for p in parts], *_order(metric, key))
                   .withColumn("_pid", F.spark_partition_id())
                   .withColumn("_mid", F.monotonically_increasing_id()))
    tagged = sorted_rows.checkpoint(eager=True)
    # A slice is what one sorted partition holds of one period.
    piece = Window.partitionBy("_pid", *parts)
    local = (tagged.withColumn("_row", F.row_number().over(piece.orderBy("_mid")))
             .withColumn("_dense", F.dense_rank().over(piece.orderBy(F.col(metric).desc()))))
    slices = local.groupBy("_pid", *parts).agg(
        F.count(F.lit(1)).alias("_n"), F.max("_dense").alias("_values"),
        F.min_by(metric, "_row").alias("_head"), F.max_by(metric, "_row").alias("_tail"))
    earlier = Window.partitionBy(*parts).orderBy("_pid")
    # A value that runs on from the slice before counts once.
    runs_on = (F.row_number().over(earlier) > 1) & F.lag("_tail").over(earlier).eqNullSafe(F.col("_head"))
    offsets = (slices.withColumn("_shared", runs_on.cast("int"))
               .select(F.col("_pid").alias("_slice"), *[F.col(c).alias(f"_of_{c}") for c in parts],
                       (F.sum("_n").over(earlier) - F.col("_n")).alias("_rows_before"),
                       (F.sum(F.col("_values") - F.col("_shared")).over(earlier)
                        - F.col("_values")).alias("_values_before")))
    same = F.col("_pid") == F.col("_slice")
    for c in parts:
        same &= F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    return local.join(offsets, same).select(
        *df.columns, (F.col("_dense") + F.col("_values_before")).cast("int").alias(rank_name),
        (F.col("_row") + F.col("_rows_before")).cast("int").alias(position_name))
