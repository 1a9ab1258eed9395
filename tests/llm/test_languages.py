import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import languages as lg


def test_language_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    centroids = lg.learn_languages(docs.filter(~lg.held_out("doc_id")))
    assert centroids.languages == sorted(centroids.languages) and set(centroids.languages) == {"de", "en", "es", "fr"}
    judged = lg.with_language(docs, centroids).filter(lg.held_out("doc_id"))
    right, near = judged.select(F.avg((F.col("language.lang") == F.col("lang")).cast("int")),
                                F.avg((~F.col("language.rejected")).cast("int"))).first()
    assert right > 0.97 and near > 0.9


def test_texts_without_letters_or_far_from_all(spark):
    rng = random.Random(1)
    # Invented words of two invented languages.
    words = {"xa": ["kolu", "mirelo", "tanuk", "oru"], "xb": ["shtrep", "grzk", "vlasht", "pnst"]}
    text = lambda lang, n: " ".join(rng.choice(words[lang]) for _ in range(n))
    rows = [(i, lang, text(lang, 1 + i % 50)) for i, lang in enumerate(["xa", "xb"] * 60)]
    docs = spark.createDataFrame([*rows, (None, "xa", "x"), (7, None, "x"), (8, "xa", None)], "doc_id bigint, lang string, text string")
    centroids = lg.learn_languages(docs)
    odd = [None, "", " 12 .,", "oru " * 50_000, "MIRELO tanuk", "vlasht", "жук ест лист " * 9]
    asked = spark.createDataFrame([(i, t, "old") for i, t in enumerate(odd)], "i int, text string, score string")
    got = {r.i: r for r in lg.with_language(asked, centroids, name="found").collect()}
    assert [tuple(got[i].found) for i in range(3)] == [("und", 0.0, True)] * 3
    assert [got[i].found.lang for i in (3, 4, 5)] == ["xa", "xa", "xb"] and got[0].score == "old"
    assert got[6].found.rejected and 0 <= got[6].found.score < got[4].found.score <= 1


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "doc_id bigint, lang string, text string")
    centroids = lg.learn_languages(none)
    assert lg.with_language(none, centroids).count() == 0
    one = spark.createDataFrame([("word",)], "text string")
    assert lg.with_language(one, centroids).first().language.lang == "und"


@pytest.mark.parametrize("n", [1, 3, 40])
def test_clusters_of_separate_directions(n):
    rows = np.repeat(np.eye(4, 10, dtype=np.float32), n, axis=0)
    centres, reach = lg.cluster(rows)
    assert len(centres) == 4 and np.allclose(sorted(map(tuple, centres)), sorted(map(tuple, np.eye(4, 10)))) and np.allclose(reach, 1)
