"""Order documents so that sources appear at their target weights.

Documents of a source are cut into blocks. Over a period of slots each source
gets an integer number of slots, and its blocks get windows: block ``j`` of a
source with ``share`` of ``slots`` may not come before ``floor(j * slots / share)``
and must be out by ``ceil((j + 1) * slots / share)``. Filling every slot with the
released block of earliest deadline keeps each source within one block of its
target at any point. The slot table covers one period and repeats, so its size
depends on the number of sources alone. When a source runs out, its slots are
skipped and the others go on in their proportions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marquee.session import checkpoint_root
from marquee.sources.tables import read_table

SLOTS = 1000          # slots of a period at least: the resolution of the weights
BLOCK_DOCS = 16       # documents of a block
BUCKET_DOCS = 50_000  # documents numbered in one task on average


def tempered_weights(docs: DataFrame, source_col: str = "source", exponent: float = 0.5) -> DataFrame:
    """``(source, weight)``: each source's document count to the power ``exponent``.

    Below 1 this lifts small sources, as is usual for training mixtures. Null is
    a source of its own.
    """
    return (docs.groupBy(F.col(source_col).alias("source"))
            .agg(F.pow(F.count("*"), F.lit(exponent)).alias("weight")))


def slot_table(weights: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``(source, share, j, slot, slots)``: the slot of every block ``j`` of one period.

    Every source with a positive weight gets one slot at least, and the others go
    by largest remainder; with more sources than ``slots`` the period grows.
    """
    listed = (weights.filter("weight > 0")
              .groupBy().agg(F.sort_array(F.collect_list(F.struct("source", "weight"))).alias("all")))
    n = F.greatest(F.lit(slots), F.size("all"))
    total = F.aggregate("all", F.lit(0.0), lambda a, x: a + x["weight"])
    free = F.col("slots") - F.size("all")
    # One slot for each, the rest in proportion; what rounding leaves goes to the largest remainders.
    exact = listed.select("all", n.alias("slots"), total.alias("total")).select(
        "slots", free.alias("free"), F.posexplode(F.transform("all", lambda x: F.struct(
            x["source"].alias("source"), (x["weight"] / F.col("total") * free).alias("exact")))).alias("s", "x"))
    rounded = exact.groupBy("slots", "free").agg(
        F.sort_array(F.collect_list(F.struct((F.floor("x.exact") - F.col("x.exact")).alias("less"), "s",
                                             "x.source", F.floor("x.exact").alias("base")))).alias("all"))
    spare = F.col("free") - F.aggregate("all", F.lit(0).cast("bigint"), lambda a, x: a + x["base"])
    shares = rounded.select("slots", F.transform("all", lambda x, i: F.struct(
        x["s"].alias("s"), x["source"].alias("source"),
        (1 + x["base"] + F.when(i < spare, 1).otherwise(0)).alias("share"))).alias("all"))
    shares = shares.select("slots", F.sort_array("all").alias("all"))
    # Fold over the slots: ``next`` holds each source's next block, ``order`` the chosen sources.
    release = lambda j, share: F.floor(j * F.col("slots") / share)
    deadline = lambda j, share: F.ceil((j + 1) * F.col("slots") / share)
    pick = lambda nexts, t: F.array_min(F.transform("all", lambda x, i: F.when(
        (nexts[i] < x["share"]) & (release(nexts[i], x["share"]) <= t),
        F.struct(deadline(nexts[i], x["share"]).alias("due"), i.alias("i")))))["i"]

    def fill(state, t):
        chosen = pick(state["next"], t)
        return F.transform(F.array(chosen), lambda c: F.struct(
            F.transform(state["next"], lambda j, i: F.when(i == c, j + 1).otherwise(j)).alias("next"),
            F.concat(state["order"], F.array(F.struct(c.alias("i"), state["next"][c].alias("j")))).alias("order")))[0]

    start = F.struct(F.transform("all", lambda x: F.lit(0).cast("bigint")).alias("next"),
                     F.array().cast("array<struct<i:int,j:bigint>>").alias("order"))
    filled = shares.select("all", "slots", F.aggregate(
        F.sequence(F.lit(0), F.col("slots") - 1), start, fill)["order"].alias("order"))
    placed = filled.select("all", "slots", F.posexplode("order").alias("slot", "o"))
    return placed.select(F.element_at("all", F.col("o.i") + 1)["source"].alias("source"),
                         F.element_at("all", F.col("o.i") + 1)["share"].alias("share"),
                         F.col("o.j").alias("j"), "slot", "slots")


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, id_col: str = "doc_id",
                source_col: str = "source", block_docs: int = BLOCK_DOCS) -> DataFrame:
    """``docs`` with ``mix_slot`` and ``mix_offset``: read in this order, sources come at their weights.

    ``weights`` is ``(source, weight)``; the default is ``tempered_weights``. Every
    row is kept once. Sources without a positive weight have a null slot and so
    stay out of the mixture. Inside a source the order is pseudo-random but the
    same on every run; rows that repeat an id keep together in any order. An empty
    table gives an empty one. Other columns pass through unchanged.
    """
    checkpoint_root(docs.sparkSession)
    weights = tempered_weights(docs, source_col) if weights is None else weights
    docs = docs.drop("mix_slot", "mix_offset")
    buckets = 1 + docs.count() // BUCKET_DOCS
    # Number the documents of a source bucket by bucket, so that no task holds a whole source.
    # The caller's columns travel as one, so their names cannot clash with those used here.
    hashed = F.xxhash64(F.col(id_col))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                       hashed.alias("hash"), F.pmod(F.shiftright(hashed, 20), F.lit(buckets)).alias("bucket"))
    before = W.partitionBy("source").orderBy("bucket").rowsBetween(W.unboundedPreceding, -1)
    sizes = rows.groupBy("source", "bucket").agg(F.count("*").alias("n")).select(
        "source", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    slots = slot_table(weights).checkpoint()
    shares = slots.select(F.col("source").alias("mixed"), "share", "slots").distinct()
    places = sizes.join(shares, F.col("source").eqNullSafe(F.col("mixed")), "left").select(
        F.col("source").alias("from_source"), F.col("bucket").alias("from_bucket"), "before", "share", "slots")
    own = W.partitionBy("source", "bucket").orderBy("hash", "id")
    rows = rows.withColumn("rank", F.row_number().over(own) - 1)
    rows = rows.join(F.broadcast(places) if buckets <= 1000 else places,
                     F.col("source").eqNullSafe(F.col("from_source")) & (F.col("bucket") == F.col("from_bucket")))
    at = F.col("before") + F.col("rank")
    block = F.floor(at / block_docs)
    rows = rows.select("row", "source", "slots", (at % block_docs).alias("mix_offset"),
                       F.floor(block / F.col("share")).alias("period"), (block % F.col("share")).alias("j"))
    slots = slots.select(F.col("source").alias("slot_source"), F.col("j").alias("slot_j"), "slot")
    return (rows.join(F.broadcast(slots), F.col("source").eqNullSafe(F.col("slot_source"))
                      & (F.col("j") == F.col("slot_j")), "left")
            .select("row.*", (F.col("period") * F.col("slots") + F.col("slot")).alias("mix_slot"), "mix_offset"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in a mixture that lifts small sources."""
    return mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "source"))
