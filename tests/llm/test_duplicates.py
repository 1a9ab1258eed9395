import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.llm.near_duplicates import _first_parts, _ranked_tokens, near_duplicate_groups
from marquee.llm.repeated_lines import (build_index, delete_documents, drop_repeated_lines, filter_of,
                                        insert_documents, maybe_in)
from marquee.llm.repeated_passages import _units, repeated_passages

DOCS = "doc_id bigint, text string"


def words(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def groups_by_comparing_all(rows, size, percent):
    sets = {}
    for i, text in rows:
        w = [x for x in re.split("[ \t-\r]+", text or "") if x]
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            same = len(sets[a] & sets[b])
            if a < b and same and 100 * same >= percent * (len(sets[a]) + len(sets[b]) - same):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return group


@pytest.mark.parametrize("size", [2, 5])
def test_near_copies_match_comparing_all_pairs(spark, size):
    rng = random.Random(size)
    rows = []
    for _ in range(12):
        base = words(rng, rng.choice([1, 3, 60, 200]))
        for _ in range(9):
            copy = list(base)
            for _ in range(len(copy) // 60):
                copy[rng.randrange(len(copy))] = "changed"
            rows.append((len(rows), " ".join(copy)))
    rows += [(len(rows), None), (len(rows) + 1, ""), (len(rows) + 2, " \t\n"), (len(rows) + 3, "Word"), (len(rows) + 4, "wORD ")]
    want = groups_by_comparing_all([(i, t and t.lower()) for i, t in rows], size, 80)
    got = near_duplicate_groups(spark.createDataFrame(rows, DOCS), shingle_words=size).collect()
    assert {r.doc_id: r.component_id for r in got} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_close_pairs_among_texts_of_one_template(spark):
    rng = random.Random(12)
    template = words(rng, 300)
    rows = []
    for pair in range(1000):  # texts of a template are 0.73 alike, the two of a pair 0.83
        shared, at = words(rng, 10), rng.sample(range(300), 100)
        for _ in range(2):
            text = list(template)
            for k, place in enumerate(at[:10] + rng.sample(at[10:], 14)):
                text[place] = shared[k] if k < 10 else f"own{rng.randrange(10**9)}"
            rows.append((len(rows), " ".join(text)))
    sets = [set(t.split()) for _, t in rows]
    alike = lambda a, b: len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    close = [p for p in range(1000) if alike(2 * p, 2 * p + 1) >= 0.8]
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(spark.createDataFrame(rows, DOCS), shingle_words=1).collect()}
    found = sum(got[2 * p] == got[2 * p + 1] for p in close)
    assert found >= 0.99 * len(close) > 0


def test_every_excerpt_among_texts_of_one_template_is_found(spark):
    rng = random.Random(5)
    template = words(rng, 400)
    rows = []
    for pair in range(600):  # the excerpt lacks a fifth of its source, and no other two texts are alike
        common = [w for w in template if rng.random() < 0.5]
        common += [f"few{rng.randrange(4000)}" for _ in range(200)]
        extra = [f"two{(pair // 2, k)}".replace(" ", "") for k in range(len(set(common)) // 4)]
        rows += [(2 * pair, " ".join(common + extra)), (2 * pair + 1, " ".join(common))]
    got = near_duplicate_groups(spark.createDataFrame(rows, DOCS), shingle_words=1).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i // 2 * 2 for i, _ in rows}


def test_near_copies_of_odd_rows(spark):
    rows = [(1, "a b c d e f", "x"), (1, "a b c d e f", "x"), (None, "a b c d e f", None), (2, "A b\nc d e f", "y")]
    docs = spark.createDataFrame(rows, DOCS + ", sketch string").withColumnRenamed("sketch", "group")
    got = sorted(((r.doc_id or -1), r.component_id, r.kept) for r in near_duplicate_groups(docs).collect())
    assert got == [(-1, None, True), (1, 1, True), (1, 1, True), (2, 1, False)]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert len(found) == 61 + 60
    assert len({found[i] for i in range(61)}) == len({found[i] for i in range(100, 160)}) == 1
    assert found[0] != found[100]


LONG = "this line is long enough to be counted as boilerplate"


def kept_lines(index, docs):
    return {(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(index, docs).collect()}


def test_repeated_lines_follow_inserts_and_deletions(spark):
    first = spark.createDataFrame([(i, f"only {i}\n {LONG.upper()}\t") for i in range(4)] + [(4, None)], DOCS)
    more = spark.createDataFrame([(10, f"{LONG}\nend"), (11, f"{LONG}\n{LONG}")], DOCS)
    index = build_index(first)
    everything = first.union(more)
    assert {n for *_, n in kept_lines(index, everything)} == {0}
    both = insert_documents(index, more)
    assert kept_lines(both, everything) == kept_lines(build_index(everything), everything)
    assert (11, f"{LONG}\n{LONG}", 2, 0) in kept_lines(both, everything)
    assert (10, "end", 2, 1) in kept_lines(both, everything)
    back = delete_documents(both, more.select("doc_id"))
    assert kept_lines(back, everything) == kept_lines(index, everything)


def test_repeated_lines_of_odd_rows(spark):
    docs = spark.createDataFrame([(None, LONG, 1)] + [(5, LONG, 1)] * 6, DOCS + ", n_lines int")
    assert kept_lines(build_index(docs), docs) == {(None, LONG, 1, 0), (5, LONG, 1, 0)}
    empty = docs.limit(0)
    assert drop_repeated_lines(build_index(empty), empty).count() == 0


def test_filters_never_miss_a_key():
    keys = np.random.default_rng(1).integers(-2**62, 2**62, 50_000)
    table = filter_of(keys[:25_000])
    assert maybe_in(table, keys[:25_000]).all()
    assert maybe_in(table, keys[25_000:]).mean() < 0.01


def test_repeated_passage_inside_a_line_is_cut_once(spark):
    rng = random.Random(3)
    text = lambda n: " ".join(words(rng, n))
    passage = " ".join(f"{text(12)}." for _ in range(4))
    rows = [(i, f"{text(30)}. {passage} {text(30)}\n{LONG}") for i in range(5)] + [(9, LONG), (10, None), (None, passage)]
    found = {r.doc_id: r for r in repeated_passages(spark.createDataFrame(rows, DOCS)).collect()}
    assert set(found) == {1, 2, 3, 4}
    for i, row in found.items():
        (span,) = row.spans
        assert rows[i][1][span.start:span.end].strip() == passage and span.first_id == 0
        assert row.kept_text == rows[i][1][:span.start] + rows[i][1][span.end:]


@pytest.mark.parametrize("min_line", [None, 40])
def test_repeated_runs_are_cut_to_the_word(spark, min_line):
    rng = random.Random(8)
    text = lambda n: " ".join(words(rng, n))
    rows = [(0, f"{text(40)}\n{LONG}\n\nshort line number one\nshort line number two\n\n{text(300)}"), (1, " ".join(["and"] * 90))]
    source = rows[0][1].split()
    for i, size in enumerate([24, 25, 26, 40, 60, 110], 2):  # from amid the one long sentence of the first text
        at = 70 + 7 * i
        rows.append((i, f"{text(i)} É {' '.join(source[at:at + size]).upper()} {text(30)}"))
    rows += [(20, f"{text(9)}\n {LONG}\n{text(9)}"), (21, f"{text(9)}\n\nshort line number one\nshort line number two"),
             (22, "short line number one"), (30, f"é {text(5)}"), (30, f"{text(50)} {' '.join(source[80:120])}")]
    got = repeated_passages(spark.createDataFrame(rows, DOCS), min_line=min_line).collect()
    cut = {(g.doc_id, s.first_id): t[s.start:s.end] for g in got for s in g.spans for i, t in rows
           if i == g.doc_id and t[:s.start] + t[s.end:] == g.kept_text}
    want = {(i, 0): " ".join(source[70 + 7 * i:70 + 7 * i + size]).upper() for i, size in enumerate([25, 26, 40, 60, 110], 3)}
    want |= {(1, 1): " ".join(["and"] * 65), (30, 0): " ".join(source[80:120])}
    if min_line:
        want |= {(20, 0): LONG, (21, 0): "short line number one\nshort line number two"}
    assert cut == want


def test_neighbouring_runs_are_sent_together(spark):
    rng = random.Random(4)
    source = words(rng, 2000)
    rows = [(0, " ".join(source)), (1, " ".join(source[500:1900])), (2, " ".join(["and"] * 200))]
    sent = _units(spark.createDataFrame(rows, "id bigint, text string").coalesce(1), 25, None).selectExpr("id", "size(keys) n")
    found = {r.id: (r.runs, r.n_rows) for r in sent.groupBy("id").agg(F.sum("n").alias("runs"), F.count("*").alias("n_rows")).collect()}
    assert found[1][0] == 1376 and found[2][0] == 176
    assert all(4 * n_rows < runs for runs, n_rows in found.values())


def first_parts(spark, rows, percent):
    texts, parts = spark.createDataFrame(rows, "id bigint, text string"), defaultdict(set)
    ranked = spark.sparkContext.broadcast(_ranked_tokens(texts, len(rows), 1))
    for r in texts.mapInArrow(_first_parts(1, percent, ranked), "token bigint, id bigint").collect():
        parts[r.id].add(r.token)
    return parts


@pytest.mark.parametrize("percent", [50, 60, 80, 95])
def test_sets_just_alike_enough_share_a_part(spark, percent):
    rng = random.Random(percent)
    rows = []
    for size in [*range(1, 40), *range(40, 1200, 23)]:
        for larger in {size, min(size + 1, 100 * size // percent), 100 * size // percent}:
            shared = -(-percent * (size + larger) // (100 + percent))  # the least that two alike sets have in common
            if shared <= size and larger + size > 2 * shared:
                common = [f"w{k}" for k in rng.sample(range(3000), shared)]
                for n in (size, larger):
                    rows.append((len(rows), " ".join(common + [f"own{len(rows)}x{k}" for k in range(n - shared)])))
    parts = first_parts(spark, rows, percent)
    assert len(rows) > 200 and all(parts[i] & parts[i + 1] for i in range(0, len(rows), 2))


def test_texts_of_one_vocabulary_share_few_parts(spark):
    rng = random.Random(9)
    rows = [(i, " ".join(f"w{k}" for k in rng.sample(range(10000), 300))) for i in range(300)]  # each word is in 9 texts
    held = Counter(token for own in first_parts(spark, rows, 80).values() for token in own)
    assert sum(n for n in held.values() if n > 1) < 0.05 * sum(held.values())
