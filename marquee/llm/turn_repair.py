"""Cheapest repair of conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation has at most one system turn, at its start, and then pairs
of a user and an assistant turn. Every turn is kept, given another role or deleted,
and empty turns can be inserted; each edit has a cost. A Viterbi search finds the
cheapest edits, and among equally cheap ones those whose initials come first.

A conversation can hold a large share of all turns, so the search runs on chunks of
it at once. A chunk needs to know what the rest of its conversation costs from each
grammar state. It starts from a guess and corrects it in later passes with what the
next chunk found, until the guess is off by the same amount in all states, which
changes no decision. That is soon so: costs from different states differ little
after a few turns, whatever follows. Edits are then traced in the same way from
the front, each chunk beginning in the state in which the one before it ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from marquee.session import scratch_path

CHUNK_BITS = 6            # a chunk has at most 2 ** CHUNK_BITS turns
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
OPENING = 32              # characters that order turns of one number and role

# States: nothing yet, after system, after user, after assistant. A user turn follows
# all but a user turn, which an assistant turn follows.
START, SYSTEM, USER, ASSISTANT = range(4)
PAIRED = (USER, USER, ASSISTANT, USER)
Costs = tuple[int, int, int, int]
AT_END: Costs = (0, 2 * INSERT, INSERT, 0)


def _kept(state: int, code: str) -> int | None:
    """State after keeping a turn, if the grammar has it there."""
    role = code.lower()
    if role == "s":
        return SYSTEM if state == START else None
    return PAIRED[state] if role == ("a" if state == USER else "u") else None


def _options(state: int, code: str, after: Costs) -> Iterator[tuple[str, int, int]]:
    """``(edit, next state, cost of it and all that follows)`` of one turn, in the order of the initials."""
    yield "D", state, DELETE + after[state]
    if code != "-":
        extra = CUT_OFF if code.isupper() else 0
        kept = _kept(state, code)
        if kept is not None:
            yield "K", kept, extra + after[kept]
        yield "R", PAIRED[state], REROLE + extra + after[PAIRED[state]]


@lru_cache(maxsize=None)
def costs_before(code: str, after: Costs) -> Costs:
    """Cost from each state before a turn, given those after it, less the smallest of them."""
    costs = [min(c for _, _, c in _options(s, code, after)) for s in range(4)]
    for _ in range(3):
        costs = [min(c, INSERT + costs[PAIRED[s]]) for s, c in enumerate(costs)]
    return tuple(c - min(costs) for c in costs)


@lru_cache(maxsize=None)
def edits_of(code: str, state: int, after: Costs) -> tuple[str, int]:
    """Initials of the edits at one turn, insertions before it included, and the state they lead to."""
    best = lambda s: min(c for _, _, c in _options(s, code, after))
    chain = [state, PAIRED[state], PAIRED[PAIRED[state]]]
    left = min(INSERT * k + best(s) for k, s in enumerate(chain))
    for edit, then, cost in _options(state, code, after):
        if edit > "I" and left == min(INSERT * k + best(s) for k, s in enumerate(chain) if k):
            break                  # inserting is as cheap and comes first
        if cost == left:
            return edit, then
    edits, then = edits_of(code, PAIRED[state], after)
    return "I" + edits, then


def trace(codes: str, state: int, end: Costs, last: bool = False) -> tuple[list[str], int]:
    """The edits before and at every turn of a chunk, then those after its last, and the final state.

    Each edit is its initial and that of the role it gives, ``-`` for none.
    """
    after = [end]
    for code in reversed(codes[1:]):
        after.append(costs_before(code, after[-1]))
    out = []
    for code, costs in zip(codes, reversed(after)):
        marks = ""
        for edit in edits_of(code, state, costs)[0]:
            if edit in "IR":
                marks += edit + ("a" if state == USER else "u")
                state = PAIRED[state]
            else:
                marks += edit + "-"
                state = _kept(state, code) if edit == "K" else state
        out.append(marks)
    return out + [{0: "", 1: "Ia", 2: "IuIa"}[AT_END[state] // INSERT if last else 0]], state


def _text(costs: Costs) -> str:
    return ",".join(map(str, costs))


def _costs(text: str) -> Costs:
    return tuple(map(int, text.split(",")))


@F.pandas_udf(StringType())
def _front_costs(codes: pd.Series, given: pd.Series, _: pd.Series) -> pd.Series:
    """Costs from each state at the front of every chunk, from those at its end."""
    out = []
    for turns, costs in zip(codes, map(_costs, given)):
        for code in reversed(turns):
            costs = costs_before(code, costs)
        out.append(_text(costs))
    return pd.Series(out)


@F.pandas_udf(StringType())
def _end_state(codes: pd.Series, given: pd.Series, costs: pd.Series) -> pd.Series:
    """State in which the cheapest edits of every chunk end, from the one in which they begin."""
    return pd.Series([str(trace(c, int(s), _costs(v))[1]) for c, s, v in zip(codes, given, costs)])


@F.pandas_udf(ArrayType(StringType()))
def _edits(codes: pd.Series, given: pd.Series, costs: pd.Series, last: pd.Series) -> pd.Series:
    return pd.Series([trace(c, int(s), _costs(v), e)[0] for c, s, v, e in zip(codes, given, costs, last)])


def _kept_table(df: DataFrame) -> DataFrame:
    path = scratch_path(df.sparkSession, "turn-repair")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _settle(chunks: DataFrame, neighbour: Callable[[str], Column], guess: str, run: Callable) -> DataFrame:
    """Run every chunk from a guess, and again while its neighbour's result differs from what it assumed.

    ``edge`` of a chunk is what it begins with at the end of a conversation, else null.
    Adds ``given``, what it begins with, and ``result``. Every pass settles at least one
    more chunk of each conversation, and in practice nearly all.
    """
    state = _kept_table(chunks.withColumn("given", F.coalesce("edge", F.lit(guess)))
                        .withColumn("result", run("codes", "given", "costs")))
    while True:
        wanted = state.withColumn("wanted", F.coalesce("edge", neighbour("result")))
        stale = F.col("wanted") != F.col("given")
        if wanted.filter(stale).isEmpty():
            return state
        again = (wanted.filter(stale).withColumn("given", F.col("wanted"))
                 .withColumn("result", run("codes", "given", "costs")))
        state = _kept_table(wanted.filter(~stale).unionByName(again).drop("wanted"))


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for each edit: ``(conversation, place, edit, new_role, text, turn, role, fault)``.

    ``place`` orders the edits of a conversation. ``edit`` is K (the turn is kept), R (it
    gets ``new_role``), D (deleted) or I (an empty turn of ``new_role`` is inserted; ``turn``,
    ``role`` and ``fault`` are null). ``text`` is null for a deleted turn. ``fault`` is blank,
    duplicate (an earlier turn of the conversation has the same role and text), truncated
    (the text does not end in ``.``, ``!`` or ``?``) or null. Blank and duplicate turns are
    always deleted.

    Turns follow ``turn_col``, null first; equal numbers go by role, then by how their
    text begins, and repeated rows are repeated turns. A null role or text counts as one
    space. Rows without a conversation id form one conversation. Other columns are not read.
    Only digests of the texts are sorted and searched.
    """
    rows = turns.select(F.col(conv_col).alias("conversation"), F.col(turn_col).alias("turn"),
                        F.coalesce(role_col, F.lit(" ")).alias("role"), F.coalesce(text_col, F.lit(" ")).alias("text"))
    text = F.col("text")
    digest = F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest")
    seen = Window.partitionBy("conversation", "role", "digest").orderBy("turn")
    fault = (F.when(F.col("blank"), "blank").when(F.col("again") | (F.col("copy") > 0), "duplicate")
             .when(F.col("cut"), "truncated"))
    known = (rows.select("conversation", "turn", "role", F.substring(text, 1, OPENING).alias("opening"), digest,
                         (~text.rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
                         (~text.rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("cut"))
             .groupBy("conversation", "turn", "role", "opening", "digest", "blank", "cut")
             .agg(F.count(F.lit(1)).cast("int").alias("copies"))
             .withColumn("again", F.row_number().over(seen) > 1)
             .orderBy("conversation", "turn", "role", "opening", "digest"))
    known = _kept_table(known.select("*", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
                        .select("conversation", "turn", "role", "digest", fault.alias("fault"),
                                F.monotonically_increasing_id().alias("place")))
    initial = F.substring("role", 1, 1)
    code = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    code = (F.when(F.col("fault") == "truncated", F.upper(code)).when(F.col("fault").isNotNull(), "-").otherwise(code))
    turn = F.struct("place", "turn", "role", "digest", "fault", code.alias("code"))
    chunks = _kept_table(
        known.groupBy("conversation", F.shiftright("place", CHUNK_BITS).alias("chunk"))
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .withColumn("codes", F.array_join(F.transform("turns", lambda t: t["code"]), "")))

    forward, backward = (Window.partitionBy("conversation").orderBy(o) for o in (F.col("chunk"), F.col("chunk").desc()))
    is_first, is_last = (F.row_number().over(w) == 1 for w in (forward, backward))
    back = _settle(chunks.select("conversation", "chunk", "codes", F.lit("").alias("costs"),
                                 F.when(is_last, F.lit(_text(AT_END))).alias("edge")),
                   lambda c: F.lead(c).over(forward), _text((0, 0, 0, 0)), _front_costs)
    front = _settle(back.select("conversation", "chunk", "codes", F.col("given").alias("costs"),
                                F.when(is_first, F.lit(str(START))).alias("edge")),
                    lambda c: F.lag(c).over(forward), str(ASSISTANT), _end_state)
    told = front.select(F.col("conversation").alias("of"), F.col("chunk").alias("part"),
                        _edits("codes", "given", "costs", is_last).alias("edits"))
    both = chunks.join(told, F.col("conversation").eqNullSafe(F.col("of")) & (F.col("chunk") == F.col("part")))
    after = F.element_at("turns", -1)["place"] + 1
    steps = (both.select("conversation", after.alias("after"), F.explode(F.arrays_zip("turns", "edits")).alias("x"))
             .select("conversation", "after", "x.turns", F.posexplode(F.regexp_extract_all("x.edits", F.lit(".."), 0))))
    edit, gives = F.substring("col", 1, 1), F.substring("col", 2, 1)
    of_turn = lambda name: F.when(edit != "I", F.col("turns")[name]).alias(name)
    steps = steps.select(
        "conversation", (F.coalesce(F.col("turns.place"), "after") * 4 + F.col("pos")).alias("place"), edit.alias("edit"),
        F.when(gives == "u", "user").when(gives == "a", "assistant").when(edit == "K", F.col("turns.role")).alias("new_role"),
        F.when(edit.isin("K", "R"), F.col("turns.digest")).alias("wanted"), *map(of_turn, ("turn", "role", "fault")))
    texts = (rows.select(F.col("conversation").alias("of"), digest, "text").groupBy("of", "digest")
             .agg(F.first("text").alias("text")))
    stays = F.col("conversation").eqNullSafe(F.col("of")) & (F.col("wanted") == F.col("digest"))
    with_text = steps.filter("wanted is not null").join(texts, stays).drop("of", "digest")
    rest = steps.filter("wanted is null").withColumn("text", F.when(F.col("edit") == "I", ""))
    return with_text.unionByName(rest).select("conversation", "place", "edit", "new_role", "text", "turn", "role", "fault")


def _digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Walk over sorted edits; a conversation takes one row out and, but for its initials, no memory."""
    held, done = None, []

    def finish():
        key, audit, sha, _, illegal, _ = held
        done.append((key, illegal, "".join(audit), sha.hexdigest()))

    def table():
        return pd.DataFrame(done, columns=["key", "illegal", "audit", "repaired_sha256"])

    for batch in batches:
        for key, edit, new_role, text, initial in batch.itertuples(index=False):
            if held is None or held[0] != key:
                if held:
                    finish()
                held = [key, [], hashlib.sha256(), "", 0, None]
            held[1].append(edit)
            if edit != "D":
                held[2].update(f"{held[3]}{new_role}:{text}".encode())
                held[3] = "\n"
            if edit != "I":
                held[4] += held[5] is not None and held[5] + initial not in ("su", "ua", "au")
                held[5] = initial
        yield table()
        done.clear()
    if held:
        finish()
        yield table()


def repair_summary(edits: DataFrame) -> DataFrame:
    """Faults, cost, edits and digest of the repaired text for each conversation of an edit table.

    ``gaps`` counts the turn numbers missing between the first and the last, ``illegal``
    the neighbours that no repaired conversation has. A digest needs all text of its
    conversation in order, so each conversation is read in a single task, turn by turn.
    """
    is_fault = lambda name: F.count_if(F.col("fault") == name).alias(name)
    price = (F.when(F.col("edit") == "R", REROLE).when(F.col("edit") == "D", DELETE).when(F.col("edit") == "I", INSERT)
             .otherwise(0) + F.when((F.col("fault") == "truncated") & (F.col("edit") != "D"), CUT_OFF).otherwise(0))
    counts = edits.groupBy("conversation").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).alias("gaps"),
        is_fault("blank"), is_fault("duplicate"), is_fault("truncated"), F.sum(price).cast("bigint").alias("cost"))
    key = F.coalesce(F.concat(F.lit("="), F.col("conversation").cast("string")), F.lit(""))
    told = (edits.select(key.alias("key"), "place", "edit", "new_role", "text", F.substring("role", 1, 1).alias("initial"))
            .repartition("key").sortWithinPartitions("key", "place").drop("place")
            .mapInPandas(_digest, "key string, illegal bigint, audit string, repaired_sha256 string"))
    return counts.withColumn("key", key).join(told, "key").select(
        "conversation", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
