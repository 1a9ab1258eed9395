import hashlib
import random
import re
from collections import defaultdict

import pytest

from marquee.llm import turn_repair
from marquee.llm.turn_repair import repair_conversations, repair_summary

SPACE = " \t\n\x0b\x0c\r"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def faults_of(turns):
    seen, out = set(), []
    for _, role, text in turns:
        end = text.rstrip(SPACE)[-1:]
        out.append("blank" if not text.strip(SPACE) else "duplicate" if (role, text) in seen else
                   None if end in (".", "!", "?") else "truncated")
        seen.add((role, text))
    return out


def cheapest(turns, faults):
    """(cost, audit, repaired turns) by trying whole edit lists, the best one for each end state."""
    best = {"": (0, "", ())}

    def offer(into, state, entry):
        if state not in into or entry < into[state]:
            into[state] = entry

    def insertions(states):
        out = dict(states)
        for _ in range(3):
            for state, (cost, audit, done) in list(out.items()):
                offer(out, NEXT[state], (cost + 5, audit + "I", done + (({"u": "user", "a": "assistant"}[NEXT[state]], ""),)))
        return out

    for (_, role, text), fault in zip(turns, faults):
        then = {}
        for state, (cost, audit, done) in insertions(best).items():
            offer(then, state, (cost + 2, audit + "D", done))
            if fault in ("blank", "duplicate"):
                continue
            extra = 5 if fault else 0
            if role[:1] == NEXT[state] or (role[:1] == "s" and state == ""):
                offer(then, role[:1], (cost + extra, audit + "K", done + ((role, text),)))
            new = {"u": "user", "a": "assistant"}[NEXT[state]]
            offer(then, NEXT[state], (cost + 1 + extra, audit + "R", done + ((new, text),)))
        best = then
    return min(v for k, v in insertions(best).items() if k in ("", "a"))


def expected(turns):
    turns = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in turns),
                   key=lambda x: (x[0] is not None, x[0] or 0, x[1], x[2]))
    faults = faults_of(turns)
    cost, audit, done = cheapest(turns, faults)
    numbers = [t for t, _, _ in turns if t is not None]
    roles = [r[:1] for _, r, _ in turns]
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{x}" for r, x in done).encode()).hexdigest())


@pytest.mark.parametrize("bits", [0, 2, 6])
def test_equals_a_search_without_chunks(spark, monkeypatch, bits):
    monkeypatch.setattr(turn_repair, "CHUNK_BITS", bits)
    rng = random.Random(bits)
    # Made-up turns, many of them damaged.
    texts = ["Yes.", "No!", "And then", "", " \n", "Why? ", "é.", None, "a long answer that ends well enough for this test."]
    roles = ["user"] * 6 + ["assistant"] * 6 + ["system", "tool", "", None]
    rows = []
    for conv in [None, *range(40)]:
        steady = rng.random() < 0.3
        for turn in range(rng.choice([1, 2, 5, 9, 30])):
            role = ("user", "assistant")[turn % 2] if steady else rng.choice(roles)
            text = f"{turn}." if rng.random() < 0.7 else rng.choice(texts)
            rows += [(conv, None if rng.random() < 0.03 else turn, role, text)] * (2 if rng.random() < 0.1 else 1)
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    edits = repair_conversations(df.selectExpr("*", "1 place", "2 conversation", "3 digest"))
    by_conv = defaultdict(list)
    for conv, *turn in rows:
        by_conv[conv].append(turn)
    got = {r[0]: tuple(r)[1:] for r in repair_summary(edits).collect()}
    assert got == {conv: expected(turns) for conv, turns in by_conv.items()}
    kept = defaultdict(str)
    for r in sorted(edits.filter("edit <> 'D'").collect(), key=lambda r: r.place):
        kept[r.conversation] += r.new_role[0]
    assert all(re.fullmatch("(s?(ua)+)?", roles) for roles in kept.values())


def test_no_turns_give_no_edits(spark):
    none = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert repair_summary(repair_conversations(none)).count() == 0
