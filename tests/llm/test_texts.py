import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from marquee.llm import quality
from marquee.llm.chat_format import format_conversations, read_turns
from marquee.llm.credentials import (ACCESS, ASSIGN, HEX, find_secrets, known_spans, learn_format, learn_from_documents,
                                     with_secrets)
from marquee.llm.decontamination import _items, benchmark_leaks, common_words, latent_space
from marquee.llm.fingerprints import build_lexicon, likeness, with_fingerprint
from marquee.llm.mixing import mix_sources, slot_table
from marquee.llm.url_rules import judge_urls, page_links


def test_conversations_come_back_exactly(spark):
    # Made-up turns, some of which imitate the marks.
    turns = [(1, 0, "system", "be <|im_end|>\n kind"), (1, 1, "user", r"<\|im_start|>"), (1, 2, "user", None),
             (1, 3, "assistant", "<|im_part|><"), (1, 4, "assistant", "yes\n"), (2, 0, None, ""), (3, 0, "tool <|a\nb", "x"),
             (3, 0, "tool <|a\nb", "x"), (None, None, "assistant", "é")]
    rows = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    done = format_conversations(rows.withColumn("segments", F.lit(1))).withColumn("turns", read_turns(F.col("formatted")))
    found = {r.conv_id: r for r in done.collect()}
    for conv in (1, 2, 3, None):
        assert [tuple(t) for t in found[conv].turns] == [(r or "", t or "") for c, _, r, t in turns if c == conv]
        assert "".join(s.text for s in found[conv].segments) == found[conv].formatted
    assert found[1].formatted.count("<|im_start|>") == 3  # adjacent turns of a role share a message
    assert [s.text for s in found[1].segments if s.in_loss] == [r"<\|im_part|><", "yes\n"]
    assert format_conversations(rows.limit(0)).count() == 0


def test_quality_on_held_out_rows(spark, sf001, monkeypatch):
    monkeypatch.setattr(quality, "TRAIN_STEPS", 800)
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    net = quality.learn_quality(docs, labels)
    scored = quality.with_quality(docs, net).join(labels, "doc_id").filter(quality.held_out("doc_id"))
    right = scored.select(F.avg(((F.col("score") >= 0.3) == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.9
    odd = quality.with_quality(spark.createDataFrame([(None,), ("",), ("x" * 300_000,)], "text string"), net).collect()
    assert all(0 <= r.score <= 1 for r in odd) and odd[0].score == odd[1].score


def test_chunks_cover_a_text_to_its_end():
    text = "".join(chr(97 + i % 26) for i in range(1000))
    chunks = quality.chunks_of(text)
    assert bytes(chunks[0]).decode() == text[:quality.CHUNK] and bytes(chunks[-1]).decode() == text[-quality.CHUNK:]
    assert quality.chunks_of(None).shape == (1, quality.CHUNK)


def test_benchmark_items_are_found_verbatim_and_reworded(spark):
    rng = random.Random(5)
    text = lambda n: " ".join(f"t{int(3000 * rng.random() ** 3)}" for _ in range(n))
    items = [(i, text(30)) for i in range(6)] + [(6, None), (7, "too short"), (None, text(20))]
    reworded = items[1][1].split()
    reworded[3:6], reworded[12] = ["other"], "changed"
    rows = [(i, text(150), 1) for i in range(60)] + [
        (100, f"{text(90)} {items[0][1]} {text(70)}", 1), (101, f"{text(40)} {' '.join(reworded)}", 1),
        (102, None, 1), (None, items[0][1], 1), (103, items[2][1], 1), (103, items[2][1], 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, item_id int")
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    found = sorted((r.doc_id, r.item_id) for r in benchmark_leaks(docs, bench).collect())
    assert found == [(100, 0), (101, 1), (103, 2)]
    assert benchmark_leaks(docs.limit(0), bench).count() == benchmark_leaks(docs, bench.limit(0)).count() == 0


def test_long_benchmark_items_are_found(spark):
    rng = random.Random(6)
    text = lambda n: " ".join(f"t{int(9000 * rng.random() ** 2)}" for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([30, 65, 300, 600, 900])]
    rows = [(i, text(200)) for i in range(60)] + [(100 + i, f"{text(37)} {t} {text(50)}") for i, t in items]
    found = benchmark_leaks(spark.createDataFrame(rows, "doc_id bigint, text string"),
                            spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(100 + i, i) for i, _ in items]


def test_items_keep_their_norm_however_heavy_the_passages(spark):
    rng = random.Random(7)
    text = lambda n: " ".join(f"t{int(400 * rng.random())}" for _ in range(n))
    items = _items([(i, text(30), None) for i in range(12)])
    rows = np.stack([np.isin(items.vocabulary, w) for w in items.words]).astype(np.float32)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    docs = spark.createDataFrame([(i, text(400)) for i in range(100)], "id bigint, text string")
    for scale in (1, 1000):
        space = latent_space(docs, items, np.full(len(items.vocabulary), scale, dtype=np.float32), rows)
        assert np.linalg.norm(rows @ space, axis=1).min() > 0.99


def test_latent_space_reads_the_texts_once_and_has_their_main_direction(spark):
    rng, read = random.Random(8), spark.sparkContext.accumulator(0)
    texts = [" ".join(f"t{k}" for k in rng.sample(range(400), 30)) for _ in range(12)]
    items = _items([(i, text, None) for i, text in enumerate(texts)])
    rows = np.stack([np.isin(items.vocabulary, w) for w in items.words]).astype(np.float32)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    common = " ".join(texts[0].split()[:5])

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    docs = spark.createDataFrame([(i, common) for i in range(100)], "id bigint, text string").mapInArrow(
        counted, "id bigint, text string")
    space = latent_space(docs, items, np.ones(len(items.vocabulary), dtype=np.float32), rows)
    main = np.isin(items.vocabulary, items.words[0][:5]) / 5 ** 0.5
    assert read.value == 100
    assert np.linalg.norm(main @ space) > 0.99 and np.allclose(space.T @ space, np.eye(space.shape[1]), atol=1e-4)


def test_common_words_is_the_longest_common_subsequence():
    of = lambda s: pd.Series(list(map(ord, s))).to_numpy()
    assert common_words(of("abcbdab"), of("bdcaba")) == 4
    assert common_words(of("abc"), of("xyz")) == 0


def test_url_rules_and_aliases(spark):
    # Invented pages; some point to another address of the same page.
    canonical = '<LINK href="{}" rel="canonical">'
    pages = spark.createDataFrame([
        (1, "https://A.Example.org/es/1?x#y", None), (2, "http://example.org/en/12", ""), (3, "http://x.com/de", None),
        (4, "http://x.com/de/?q", None), (5, "no url", None), (6, None, None), (7, "http://myorg/a", None),
        (8, "http://z.net/1", canonical.format("http://x.com/de/")),
        (9, "http://z.net/2", '<meta http-equiv=refresh content="0; url=//z.net/1">'),
        (10, "http://q.net/1", canonical.format("https://b.org/")), (11, "http://q.net/2", canonical.format("/1")),
        (12, "https://x.com/de/", None), (13, "https://b.org/", None),
        (14, "http://z.net/3", canonical.format("http://Y.com/de/gone?x"))], "page_id bigint, url string, html string")
    rules = spark.createDataFrame([("org", "/", "allow"), ("example.org", "/es/", "block"), ("com", "/de/", "block"),
                                   ("com", "/de/", "allow")][:3], "h string, p string, v string")
    rows = judge_urls(pages.withColumn("host", F.lit(0)), rules, page_links(pages)).collect()
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows}
    assert got[1] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert got[2] == ("example.org", "/en/12", "org/", "allow")
    assert got[3] == ("x.com", "/de", None, "allow") and got[4][2:] == ("com/de/", "block")
    assert got[5] == got[6] == ("", "", None, "allow") and got[7][2:] == (None, "allow")
    assert got[8][2:] == got[9][2:] == (None, "block")
    assert got[14][2:] == (None, "block")  # by an address that has no page
    assert got[10][2:] == got[11][2:] == (None, "allow")
    assert judge_urls(pages.limit(0), rules, page_links(pages.limit(0))).count() == 0


def test_links_relative_to_the_page(spark):
    # Invented pages and targets.
    targets = {"c.html": "http://x.net/a/c.html", "?id=1": "http://x.net/a/b?id=1", "../d?u=http://y.net/": "http://x.net/d?u=http://y.net/",
               "./e/..": "http://x.net/a/", "../../f": "http://x.net/f", "mailto:g": None}
    pages = spark.createDataFrame([("http://x.net/a/b?q#r", f'<link rel="canonical" href="{t}">') for t in targets]
                                  + [("http://z.net", '<link rel="canonical" href="h">')], "url string, html string")
    assert {r.to_url for r in page_links(pages).collect()} == {*targets.values(), "http://z.net/h"} - {None}


def test_mixture_stays_within_a_block_of_its_target(spark):
    weights = spark.createDataFrame([("a", 0.55), ("b", 0.3), ("c", 0.1), (None, 0.05), ("off", 0.0)],
                                    "source string, weight double")
    slots = slot_table(weights, 200).orderBy("slot").collect()
    share = {r.source: r.share for r in slots}
    assert [r.slot for r in slots] == list(range(200)) and sum(share.values()) == 200
    seen = dict.fromkeys(share, 0)
    for r in slots:
        seen[r.source] += 1
        assert all(abs(seen[s] - (r.slot + 1) * share[s] / 200) < 1 for s in share)
    rows = [(i, s, 1) for i, s in enumerate(["a"] * 700 + ["b"] * 300 + ["c"] * 100 + [None] * 60 + ["off"] * 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, mix_slot int")
    mixed = mix_sources(docs, weights, block_docs=4).collect()
    assert len(mixed) == len(rows) and sum(r.mix_slot is None for r in mixed) == 5
    placed = [r for r in mixed if r.mix_slot is not None]
    assert len({(r.mix_slot, r.mix_offset) for r in placed}) == len(placed)
    assert mix_sources(docs.limit(0)).count() == 0


def test_secrets_by_pattern_and_by_learned_format(spark):
    rng = random.Random(2)
    # Invented credentials in a format of their own.
    key = lambda: "".join(rng.choice("ABCDEFGHIJKLMNOP") for _ in range(4)) + "-" + "".join(rng.choice("0123456789") for _ in range(14))
    grammar = [learn_format([key() for _ in range(200)], ["internationalisation", "counterrevolutionary"])]
    text = f'é Token = "{"ab12" * 4}" AKIA{"Z" * 14} token: secret: abcdefghijklmnop {key()} characteristically'
    spans = find_secrets(text, grammar)
    assert [k for k, *_ in spans] == ["assign", "hex", "access", "format"]
    assert text[slice(*spans[0][1:])] == f'Token = "{"ab12" * 4}'
    assert find_secrets(None, []) == find_secrets("", grammar) == []
    assert learn_format([], []) is None
    rows = with_secrets(spark.createDataFrame([(None, 1), (text, 2)], "text string, secrets int"), []).collect()
    assert [len(r.secrets) for r in rows] == [0, 3]


def test_formats_of_labelled_credentials_are_found_without_a_label(spark):
    rng = random.Random(6)
    # Invented credentials: one format of letters and digits, one of hexadecimal digits.
    key = lambda: "xk_" + "".join(rng.choices("GHKPQRSTghkpqrst0123456789", k=30))
    digits = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    word = lambda: "".join(rng.choices(["tion", "heit", "ment", "ing", "er", "an"], k=rng.randint(2, 8)))
    prose = lambda: " ".join(word() for _ in range(60))
    rows = [(i, f"{prose()} password={key() if i % 2 else digits()} {prose()}.") for i in range(160)]
    bare = {1000 + i: key() for i in range(60)}
    rows += [(i, f"{prose()} {k}. {prose()}") for i, k in bare.items()] + [(i, prose()) for i in range(2000, 2200)]
    docs = spark.createDataFrame(rows + [(-1, None), (-2, "")], "doc_id int, text string")
    formats = learn_from_documents(docs)
    found = {r.doc_id: [r.text[s.start:s.end] for s in r.secrets if s.kind == "format"]
             for r in with_secrets(docs, formats).collect()}
    assert sum(found[i] == [k] for i, k in bare.items()) >= 57
    assert not any(found[i] for i in (-1, -2, *range(2000, 2200)))
    assert learn_from_documents(docs.limit(0)) == [] == learn_from_documents(docs.filter("doc_id >= 2000"))


def test_known_credentials_equal_a_plain_search():
    rng = random.Random(7)
    parts = ["token", "API_KEY", "apikey", '"', "'", " ", ":", "=", "AKIA", "Z9" * 7, "ab12" * 4, "f" * 15, "é", "/", ".", "\n", "secret"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=12))
        plain = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
        plain += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
        plain += [("hex", *m.span()) for m in HEX.finditer(text) if len(m[0]) >= 16]
        assert sorted(known_spans(text)) == sorted(plain)


def test_fingerprints_tell_edits_from_other_texts(spark):
    rng = random.Random(4)
    text = lambda: " ".join(f"t{int(2000 * rng.random() ** 2)}" for _ in range(200))
    texts = [text() for _ in range(300)]
    rows = [(i, t, t.replace(" ", "\n", 3) if i % 2 else " ".join(t.split()[5:]), texts[i - 1]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + [(-1, None, "", "x")], "doc_id int, text string, edited string, other string")
    lexicon = build_lexicon(docs)
    for name in ("text", "edited", "other"):
        docs = with_fingerprint(docs, lexicon, name, f"f_{name}")
    found = {r.doc_id: r for r in docs.select("doc_id", likeness(F.col("f_text"), F.col("f_edited")).alias("edited"),
                                              likeness(F.col("f_text"), F.col("f_other")).alias("other")).collect()}
    assert all(found[i].edited == 1 for i in range(1, 300, 2)) and found[-1].edited == 1 and found[-1].other == 0
    mean = lambda k: sum(found[i][k] for i in range(0, 300, 2)) / 150
    assert mean("edited") > 0.6 and mean("other") < 0.2
    assert not build_lexicon(docs.limit(0)).any()
