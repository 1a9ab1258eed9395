import numpy as np
import pytest

from marquee.operators.retrieval import embed


def plain_search(rows, k):
    out = {}
    for size in (8, 2):
        ids = [i for i, v in rows if v and len(v) == size and None not in v and any(v)]
        m = np.array([v for i, v in rows if i in set(ids)])
        m /= np.linalg.norm(m, axis=1, keepdims=True)
        for i, scores in zip(ids, m @ m.T):
            out[i] = [ids[j] for j in np.lexsort((ids, -scores))[:k]]
    return out


def test_texts_are_encoded_a_few_at_a_time(spark, monkeypatch):
    texts = spark.range(50).selectExpr("id", "repeat(concat('word', id % 9, ' '), int(id % 4)) text").coalesce(1)
    want = embed(texts, "text").orderBy("id").collect()
    monkeypatch.setattr("marquee.operators.retrieval.ROWS", 7)
    assert embed(texts, "text").orderBy("id").collect() == want
    assert [any(r.embedding) for r in want] == [r.id % 4 > 0 for r in want]
