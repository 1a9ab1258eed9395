"""Near-duplicate documents by an exact set similarity join.

Documents are sets of word shingles. Equal sets form one class first, whatever
their number. Then a quick search joins most copies: several independent trees
branch the classes by the minwise tokens that each tree node selects, and classes
that share the token go to the same child. Small nodes are compared exhaustively on
short sketches; large ones branch again, until most of a node's members share the
next token too. Such look-alikes are cut into blocks that share the node's first
document, which ties copies together. Every node hands on a few edge-disjoint
spanning forests of its likely links instead of all its pairs, so a group of
``g`` copies costs links in proportion to ``g``.

An exact search then finds every link that is left between different groups.
The tokens of every set are dealt into more parts than two alike sets can differ
in, a few tokens to a part, so some parts of two such sets are equal. With parts
of rare tokens first, in an order that is the same for all sets, they share one
of their first parts, and hardly any other sets do. All pairs from different
groups that share such a part are compared. In both searches links are confirmed
on the full sets, and connected components give the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.components import connected_components, stored
from marquee.llm.words import hash_words, scramble, shingle_sets
from marquee.sources.tables import read_table

SKETCH = 48          # minwise tokens kept of each set
TREES = 4            # independent trees of the quick search
LEVELS = 12          # tokens chosen on a path at most
ALIKE = 0.65         # share of a node that goes to one child where the members are copies
MIXED = 0.35         # share up to which the child branches twice, else once, so that rows decay with depth
NODE_ROWS = 64       # a node up to this size is compared exhaustively by the quick search
FORESTS = 3          # edge-disjoint spanning forests of likely links that the quick search keeps of a node
TASK_ROWS = 50_000   # rows of large nodes in one task, on average
SPARE_PARTS = 16     # parts of a small set, so that few are empty of all that it could share
PARTED_PERCENT = 60  # least likeness searched by parts; below it equal parts are too few, and single tokens are used
RANKED_TEXTS = 10_000      # texts whose tokens are counted to put rare tokens first; any order finds all links
RANKED_TOKENS = 1_000_000  # most frequent tokens of these texts that every task knows (12 MB)
BLOCK_ROWS = 1_000   # holders of one token compared at once are two blocks of this size at most, on average
FEW_ROWS = 16        # holders of a token up to which their pairs are smaller than their bits
PAIRS = 200_000      # pairs of the exact search looked at together, which bounds the memory of a task
PAIR_WORDS = 1 << 21  # 64-bit words of their bits compared at once
BROADCAST_IDS = 2_000_000  # ids sent to every executor at most (16 MB); beyond it, a shuffle join

_SEEDS = np.random.default_rng(11).integers(1, 2**63, SKETCH, dtype=np.uint64) | np.uint64(1)


def _sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Bits of the smallest hash of every set under each seed; zeros for an empty set."""
    out = np.zeros((len(sets), SKETCH), dtype=np.int16)
    filled = [i for i, s in enumerate(sets) if len(s)]
    for k in range(0, len(filled), 256):
        rows = filled[k:k + 256]
        flat = np.concatenate([sets[i] for i in rows])
        sizes = np.array([len(sets[i]) for i in rows])
        at = np.cumsum(sizes) - sizes
        for j, seed in enumerate(_SEEDS):
            least = np.minimum.reduceat(flat * seed, at)
            out[rows, j] = ((least >> np.uint64(20)) & np.uint64(0xFFFF)).astype(np.uint16).view(np.int16)
    return out


def _bits(tokens: np.ndarray) -> np.ndarray:
    """Whether an odd number of tokens falls on each place; sets differ in no fewer tokens than their bits do.

    There are two to four places for each token, and a power of two, so halves of a longer row fold into a shorter one.
    """
    places = 64 << max(0, (len(tokens) - 1) // 32).bit_length()
    at = (scramble(tokens) & np.uint64(places - 1)).view(np.int64)
    return np.packbits(np.bincount(at, minlength=places) & 1, bitorder="little").view(np.int64)


def _describe(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sets = shingle_sets(hash_words(part.column(1)), shingle_words)
                digest = np.array([(s.sum(dtype=np.uint64), scramble(s ^ _SEEDS[0]).sum(dtype=np.uint64))
                                   for s in sets], dtype=np.uint64).reshape(-1, 2).view(np.int64)
                sketch = pa.FixedSizeListArray.from_arrays(pa.array(_sketches(sets).ravel()), SKETCH)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(digest[:, 0]), pa.array(digest[:, 1]),
                     sketch.cast(pa.list_(pa.int16())), pa.array([_bits(s) for s in sets], pa.list_(pa.int64()))],
                    ["id", "n_shingles", "d1", "d2", "sketch", "bits"])
    return run


def _tokens(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                sets = shingle_sets(hash_words(batch.column(1).slice(at, 1000)), shingle_words)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(sets).view(np.int64))], ["token"])
    return run


def _parts(codes: np.ndarray, rarity: np.ndarray, sizes: np.ndarray, min_percent: int,
           above: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the parts of every set, rare ones lowest, how many parts it has, and how many of them must be searched.

    Sets between two powers of two have equally many parts. A set that may be alike to
    larger ones beyond the upper power is dealt once more, as they are (``above``).
    """
    far, both = 100 - min_percent, 100 + min_percent
    band = np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64)
    partner = 100 * sizes // min_percent     # size of the largest set that is alike enough
    most = partner if above else np.minimum(partner, 1 << band)
    differ = (sizes + most) * far // both    # tokens that only one of the two has, at most
    needed = np.where((differ > 0) & (partner > 1 << band if above else True), differ + 1, 0)
    band += above
    count = np.where(needed > 0, SPARE_PARTS + 3 * far * (1 << band) // both, 0)
    first = np.cumsum(count) - count
    used = np.repeat(needed > 0, sizes)
    codes, rarity = codes[used], rarity[used]
    own = np.repeat(np.arange(len(sizes)), np.where(needed > 0, sizes, 0))
    high, low = codes >> np.uint64(32), codes & np.uint64(0xFFFFFFFF)
    part = first[own] + (low * count[own].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    total = lambda values: np.bincount(part, weights=values, minlength=int(count.sum())).astype(np.uint64)
    place = np.arange(int(count.sum())) - np.repeat(first, count) + (np.repeat(band, count) << 40)
    return _keys((total(high) << np.uint64(32)) + total(low) + scramble(place.astype(np.uint64)), total(rarity)), count, needed


def _keys(codes: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    top = np.uint64((1 << 14) - 1)
    return top - np.minimum(rarity.astype(np.uint64), top) << np.uint64(50) | scramble(codes) >> np.uint64(14)


def _first_parts(shingle_words: int, min_percent: int, ranked):
    """Of every set so many of its rarest parts that two sets alike to ``min_percent``, but not equal, share one of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights = ranked.value
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sets = shingle_sets(hash_words(part.column(1)), shingle_words)
                sizes, tokens = np.array([len(s) for s in sets]), np.concatenate(sets)
                place = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
                rarity, codes = np.where(known[place] == tokens, weights[place], weights[-1]), scramble(tokens)
                if min_percent < PARTED_PERCENT:
                    needed = np.where(sizes > 0, sizes - (sizes * min_percent + 99) // 100 + 1, 0)
                    dealt = [(_keys(codes, rarity), sizes, needed)]
                else:
                    dealt = [_parts(codes, rarity, sizes, min_percent, above) for above in (False, True)]
                for keys, count, needed in dealt:
                    ends = np.cumsum(count)
                    first = [np.partition(keys[b - c:b], n - 1)[:n]
                             for b, c, n in zip(ends.tolist(), count.tolist(), needed.tolist()) if n]
                    if first:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.concatenate(first).view(np.int64)), pa.array(np.repeat(part.column(0).to_numpy(), needed))],
                            ["token", "id"])
    return run


def _full_sets(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sets = [s.view(np.int64) for s in shingle_sets(hash_words(part.column(1)), shingle_words)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])
    return run


def _forests(pairs: np.ndarray, likeness: np.ndarray) -> list[int]:
    """Positions of the pairs in ``FORESTS`` successive spanning forests, likeliest pairs first."""
    left, chosen = np.argsort(-likeness, kind="stable").tolist(), []
    ends = pairs.tolist()
    for _ in range(FORESTS):
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            while parent.setdefault(x, x) != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        rest = []
        for p in left:
            a, b = root(ends[p][0]), root(ends[p][1])
            if a == b:
                rest.append(p)
            else:
                parent[a] = b
                chosen.append(p)
        left = rest
    return chosen


def _compare(min_percent: int):
    """Likely links inside every small node, enough to tie its copies together; rows come sorted by node."""
    share = min_percent / 100
    least = int(SKETCH * share - 4 * (SKETCH * share * (1 - share)) ** 0.5)

    def links(node, ids, groups, sizes, sketches) -> Iterator[np.ndarray]:
        found, sketches = [], sketches.flatten().to_numpy().reshape(-1, SKETCH)
        for step in range(1, len(node)):
            i = np.flatnonzero(node[step:] == node[:-step])
            if not len(i):
                break
            small, large = np.minimum(sizes[i], sizes[i + step]), np.maximum(sizes[i], sizes[i + step])
            i = i[(100 * small >= min_percent * large) & (groups[i] != groups[i + step])]
            for k in range(0, len(i), 20_000):
                j = i[k:k + 20_000]
                agree = (sketches[j] == sketches[j + step]).sum(axis=1)
                j, agree = j[agree >= least], agree[agree >= least]
                found.append(np.stack([j, j + step, agree], axis=1))
        if not found:
            return
        found = np.concatenate(found)
        found = found[np.argsort(node[found[:, 0]], kind="stable")]
        cuts = np.flatnonzero(np.diff(node[found[:, 0]])) + 1
        for group in np.split(found, cuts):
            if len(group) > FORESTS:
                group = group[_forests(group[:, :2], group[:, 2])]
            yield group[:, :2]

    return _node_by_node(links)


def _differing_bits(bits: pa.Array, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """In how many bits rows ``i`` and ``j`` differ; of two lengths the longer one, twice the other, is folded."""
    flat = bits.flatten().to_numpy().view(np.uint64)
    width = bits.value_lengths().to_numpy().astype(np.int64)
    start = np.cumsum(width) - width
    short, out = np.minimum(width[i], width[j]), np.zeros(len(i), dtype=np.int64)

    def folded(rows: np.ndarray, w: int) -> np.ndarray:
        words = flat[start[rows][:, None] + np.arange(w)]
        long = np.flatnonzero(width[rows] > w)
        words[long] ^= flat[start[rows[long]][:, None] + np.arange(w, 2 * w)]
        return words

    for w in np.unique(short).tolist():
        alike, step = np.flatnonzero(short == w), max(1, PAIR_WORDS // max(1, w))
        for k in range(0, len(alike), step):
            p = alike[k:k + step]
            out[p] = np.bitwise_count(folded(i[p], w) ^ folded(j[p], w)).sum(axis=1, dtype=np.int64)
    return out


def _may_be_alike(bits: pa.Array, i: np.ndarray, j: np.ndarray, tokens: np.ndarray, min_percent: int) -> np.ndarray:
    """False for rows ``i`` and ``j``, of so many tokens together, whose sets differ in too many of them."""
    return _differing_bits(bits, i, j) * (100 + min_percent) <= tokens * (100 - min_percent)


def _compare_all(min_percent: int):
    """Every pair of different groups inside a node that may be alike enough; rows come sorted by node and group."""
    def links(node, ids, groups, sizes, bits) -> Iterator[np.ndarray]:
        if not len(node):
            return
        new_node = np.diff(node, prepend=node[0] - 1) != 0
        new_group = np.flatnonzero(new_node | (np.diff(groups, prepend=groups[0]) != 0))
        end = np.append(np.flatnonzero(new_node), len(node))[np.cumsum(new_node)]
        after = np.append(new_group, len(node))[np.searchsorted(new_group, np.arange(len(node)), side="right")]
        until = np.cumsum(end - after)  # each row meets the rows of its node that follow its own group
        for p in range(0, int(until[-1]), PAIRS):
            pair = np.arange(p, min(p + PAIRS, int(until[-1])))
            i = np.searchsorted(until, pair, side="right")
            j = end[i] - (until[i] - pair)
            near = 100 * np.minimum(sizes[i], sizes[j]) >= min_percent * np.maximum(sizes[i], sizes[j])
            i, j = i[near], j[near]
            near = _may_be_alike(bits, i, j, sizes[i] + sizes[j], min_percent)
            yield np.stack([i[near], j[near]], axis=1)

    return _node_by_node(links)


def _pairs_alike_in_bits(min_percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                i = np.arange(part.num_rows)
                near = _may_be_alike(pa.concat_arrays([part.column(5), part.column(6)]), i, i + len(i),
                                     part.column(4).to_numpy(), min_percent)
                yield part.select([0, 1, 2, 3]).filter(pa.array(near))
    return run


def _node_by_node(links):
    """Runs ``links`` on all rows of some whole nodes at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list | None = None  # rows of a node that may go on in the next batch
        for batch in _then_none(batches):
            if batch is not None:
                if not batch.num_rows:
                    continue
                new = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(4)]
                if kept is None:
                    kept = [*new, batch.column(4)]
                else:
                    kept = [*map(np.concatenate, zip(kept[:4], new)), pa.concat_arrays([kept[4], batch.column(4)])]
                cut = int(np.searchsorted(kept[0], kept[0][-1]))
            elif kept is None:
                return
            else:
                cut = len(kept[0])
            for pairs in links(*(x[:cut] for x in kept)):
                ends = kept[1][pairs]
                pairs = np.take_along_axis(pairs, np.argsort(ends, axis=1), axis=1)
                columns = [*kept[1][pairs].T, *kept[2][pairs].T]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "group_a", "group_b"])
            kept = [x[cut:] for x in kept]
    return run


def _then_none(items: Iterator) -> Iterator:
    yield from items
    yield None


def _branches(classes: DataFrame) -> DataFrame:
    """The small nodes of all trees."""
    token = lambda node, k: F.element_at(
        "sketch", (F.pmod(F.xxhash64(node, k), F.lit(SKETCH)) + 1).cast("int"))
    row = ["id", "group", "n_shingles", "sketch"]
    paths = classes.select(*row, F.explode(F.array([F.lit(t) for t in range(TREES)])).alias("k"))
    paths = paths.select(*row, F.xxhash64("k", token(F.lit(0), F.col("k"))).alias("node"),
                         F.lit(None).cast("bigint").alias("above"))
    leaves = []
    for level in range(1, LEVELS + 1):
        large = stored(paths.groupBy("node").agg(F.count("*").alias("size"), F.min("id").alias("first"),
                                                 F.max("above").alias("above"))
                       .filter(F.col("size") > NODE_ROWS)
                       .withColumn("share", F.coalesce(F.col("size") / F.col("above"), F.lit(0.0))).drop("above"))
        n_large, n_rows = large.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
        if not n_large:
            leaves.append(paths.select("node", *row))
            break
        side = F.broadcast(large) if n_large <= BROADCAST_IDS else large
        leaves.append(paths.join(side, "node", "left_anti").select("node", *row))
        inner = stored(paths.drop("above").join(side, "node").coalesce(1 + n_rows // TASK_ROWS))
        alike = (F.col("share") >= ALIKE) | F.lit(level == LEVELS)
        blocks = F.ceil(F.col("size") * 2 / NODE_ROWS)
        block = F.when(F.col("id") == F.col("first"), F.sequence(F.lit(0).cast("bigint"), blocks - 1)).otherwise(
            F.array(F.pmod(F.xxhash64("id", "node"), blocks)))
        leaves.append(inner.filter(alike).select(*row, "node", F.explode(block).alias("block"))
                      .select(F.xxhash64("node", "block").alias("node"), *row))
        children = F.when(F.col("share") <= MIXED, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
        paths = (inner.filter(~alike).select(*row, "node", "size", F.explode(children).alias("k"))
                 .select(*row, F.xxhash64("node", "k", token(F.col("node"), F.col("k"))).alias("node"),
                         F.col("size").alias("above")))
    return reduce(DataFrame.unionByName, leaves)


PAIR_COLUMNS = "a bigint, b bigint, group_a bigint, group_b bigint"


def _likely_links(classes: DataFrame, min_percent: int) -> DataFrame:
    """Pairs of class ids whose sketches look similar enough, as many as tie copies together."""
    return stored(_branches(classes).repartition("node").sortWithinPartitions("node", "id")
                  .mapInArrow(_compare(min_percent), PAIR_COLUMNS).distinct())


def _ranked_tokens(texts: DataFrame, n_texts: int, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Frequent tokens in order, and how rare each is among about ``RANKED_TEXTS`` texts; last, how rare all others are."""
    every = 1 + n_texts // RANKED_TEXTS
    some = texts.filter(F.pmod(F.xxhash64("id"), F.lit(every)) == 0)
    top = (some.mapInArrow(_tokens(shingle_words), "token bigint").groupBy("token").agg(F.count("*").alias("n"))
           .filter("n > 1").orderBy(F.desc("n"), "token").limit(RANKED_TOKENS).toArrow())
    known, counts = top.column("token").to_numpy().view(np.uint64), top.column("n").to_numpy()
    order = np.argsort(known)
    # Eighths of a bit of information, which add up over the tokens of a part.
    rarity = 1 + np.maximum(0, 8 * np.log2(max(1, n_texts / every) / np.append(counts[order], 1))).astype(np.int64)
    return np.append(known[order], np.uint64(2**64 - 1)), rarity


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows whose token more than one row has; rows come sorted by token."""
    last = None
    for batch in _then_none(batches):
        if batch is not None and not batch.num_rows:
            continue
        rows = [last] if last is not None else []
        rows += [batch] if batch is not None else []
        if not rows:
            return
        table = pa.Table.from_batches(rows).combine_chunks().to_batches()[0]
        token = table.column(0).to_numpy()
        same = np.concatenate([[False], token[1:] == token[:-1]])
        held = same | np.append(same[1:], False)
        # The last row, and the one before it if equal, wait for the next batch.
        keep = len(token) if batch is None else len(token) - 1 - int(same[-1])
        yield table.filter(pa.array(held & (np.arange(len(token)) < keep)))
        last = table.slice(keep) if batch is not None else None


def _remaining_links(classes: DataFrame, sets: DataFrame, texts: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """All pairs of class ids in different groups that may be alike enough; no such pair is left out."""
    n_classes, ids = classes.count(), classes.select("id").distinct()
    texts = texts.join(F.broadcast(ids) if n_classes <= BROADCAST_IDS else ids, "id", "left_semi")  # one of equal texts
    ranked = texts.sparkSession.sparkContext.broadcast(_ranked_tokens(texts, n_classes, shingle_words))
    tokens = (texts.mapInArrow(_first_parts(shingle_words, min_percent, ranked), "token bigint, id bigint")
              .repartition("token").sortWithinPartitions("token").mapInArrow(_shared, "token bigint, id bigint"))
    tokens = stored(tokens.join(classes.select("id", "group").distinct(), "id"))
    mixed = (tokens.groupBy("token").agg(F.count("*").alias("n"), F.min("group").alias("least"), F.max("group").alias("most"))
             .filter("least < most").select("token", "n", F.ceil(F.col("n") / BLOCK_ROWS).alias("blocks")))
    # Holders of a frequent token are dealt into blocks, and every two blocks meet in a node of their own.
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("bigint"))).otherwise(
        F.array_except(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1), F.array("own")))
    nodes = (tokens.join(mixed, "token").withColumn("own", own)
             .select("id", "group", "token", "n", "own", F.explode(others).alias("other"))
             .select("id", "group", "n", F.xxhash64("token", F.least("own", "other"), F.greatest("own", "other")).alias("node")))
    nodes, bits = stored(nodes), sets.select("id", "n_shingles", "bits")
    few = (nodes.filter(F.col("n") <= FEW_ROWS).join(sets.select("id", "n_shingles"), "id")
           .withColumn("bits", F.array().cast("array<bigint>")))
    many = nodes.filter(F.col("n") > FEW_ROWS).join(bits, "id")
    pairs = stored(few.unionByName(many).select("node", "id", "group", "n_shingles", "bits")
                   .repartition("node").sortWithinPartitions("node", "group")
                   .mapInArrow(_compare_all(min_percent), PAIR_COLUMNS).distinct())
    return stored(pairs.join(bits.toDF("a", "size_a", "bits_a"), "a").join(bits.toDF("b", "size_b", "bits_b"), "b")
                  .select("a", "b", "group_a", "group_b", F.col("size_a") + F.col("size_b"), "bits_a", "bits_b")
                  .mapInArrow(_pairs_alike_in_bits(min_percent), PAIR_COLUMNS).distinct())


def _confirmed(links: DataFrame, texts: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """The groups of the links that hold on the full sets."""
    ends = links.select("a").union(links.select("b")).distinct().toDF("id")
    ends = F.broadcast(ends) if ends.count() <= BROADCAST_IDS else ends
    full = (texts.join(ends, "id", "left_semi")
            .mapInArrow(_full_sets(shingle_words), "id bigint, shingles array<bigint>")
            .dropDuplicates(["id", "shingles"]))
    shared, both = F.size(F.array_intersect("sa", "sb")), F.size("sa") + F.size("sb")
    return (links.join(full.toDF("a", "sa"), "a").join(full.toDF("b", "sb"), "b")
            .filter(100 * shared >= min_percent * (both - shared)).select("group_a", "group_b"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 5, min_percent: int = 80) -> DataFrame:
    """One row per document: ``<id_col>, n_shingles, component_id, kept``.

    Two documents are linked when their sets of ``shingle_words``-word shingles
    share at least ``min_percent`` percent of their union; ``component_id`` is the
    smallest id reachable over links and ``kept`` marks that document. Null and
    blank texts have an empty set and stay alone. Rows that repeat an id count as
    one document. Rows without an id stay alone, with a null ``component_id``, and
    are kept. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    sets = stored(texts.mapInArrow(
        _describe(shingle_words), "id bigint, n_shingles bigint, d1 bigint, d2 bigint, sketch array<smallint>, "
        "bits array<bigint>"))
    filled = sets.filter("id is not null and n_shingles > 0")
    key = ["d1", "d2", "n_shingles"]
    classes = stored(filled.groupBy(*key).agg(F.min("id").alias("id"), F.first("sketch").alias("sketch"))
                     .withColumn("group", F.col("id")))
    # Rows that repeat an id with another text tie that id's classes together.
    repeated = filled.groupBy("id").agg(F.count("*").alias("n")).filter("n > 1")
    tied = (filled.join(repeated, "id", "left_semi").select(*key, F.col("id").alias("own"))
            .join(classes, key).select("own", "group"))
    for exact in (False, True):
        links = (_remaining_links(classes, filled, texts, shingle_words, min_percent) if exact
                 else _likely_links(classes, min_percent))
        merged = _confirmed(links, texts, shingle_words, min_percent)
        merged = connected_components(merged if exact else merged.union(tied))
        classes = stored(classes.join(merged.toDF("group", "into"), "group", "left")
                         .withColumn("group", F.coalesce("into", "group")).drop("into"))
    least = classes.groupBy("group").agg(F.min("id").alias("component_id"))
    by_class = classes.join(least, "group").select(*key, "component_id")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return (sets.drop("sketch", "bits").join(by_class, key, "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy groups of all documents, on two-word shingles."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=2)
