import random
import re
from collections import Counter, defaultdict

import pytest

from marquee.llm import collocations as c


def plain_collocations(rows, min_count, longest=5):
    """(lang, phrase) -> (a, l, r, n, score), counted phrase by phrase."""
    count, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for k in range(1, longest + 1):
                count[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = {}
    for lang, f in count.items():
        candidates = {p: a for p, a in f.items() if a >= min_count and len(p) > 1}
        hidden = {q[i:j] for q, a in candidates.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                  if j - i < len(q) and f[q[i:j]] == a}
        for p, a in candidates.items():
            if p not in hidden:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                out[lang, " ".join(p)] = (a, f[p[:k]], f[p[k:]], total[lang], score)
    return out


@pytest.mark.parametrize("slice_bytes", [1, 500, 1 << 24])
def test_equals_plain_counting(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(c, "SLICE_BYTES", slice_bytes)
    rng = random.Random(3)
    word = lambda: rng.choice(["The", "the", "a", "é", "b\x0bc", "of", "x'y", "É"] + [f"w{int(60 * rng.random() ** 2)}" for _ in range(6)])
    rows = [(rng.choice(["en", "en", "fr", None]), rng.choice([" ", "\t ", " "]).join(
        rng.choice(["so to speak of it", "so to speak", word(), word(), word() + rng.choice([",", ".", "!\n", ""])])
        for _ in range(rng.choice([0, 1, 5, 60, 200])))) for _ in range(120)] + [("en", None), ("de", ""), ("de", "...")]
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 slice", "2 id", "3 phrase")
    found = {(r.lang, r.phrase): (r.a, r.l, r.r, r.n, r.score)
             for r in c.collocations(*c.frequent_phrases(docs.repartition(3), min_count=5)).collect()}
    assert found == plain_collocations(rows, 5) and len(found) > 50


def test_ranks_within_a_language(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("lang", "text")
    want = defaultdict(list)
    for (lang, phrase), (a, l, r, n, score) in plain_collocations(map(tuple, docs.collect()), 100).items():
        want[lang].append((-score, -a, phrase.encode(), l, r, n))
    got = sorted(map(tuple, c.best_collocations(docs, top=50).collect()))
    assert got == [(lang, i + 1, p.decode(), -a, l, r, n, -s) for lang in sorted(want)
                   for i, (s, a, p, l, r, n) in enumerate(sorted(want[lang])[:50])]


def test_no_documents(spark):
    assert c.best_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
