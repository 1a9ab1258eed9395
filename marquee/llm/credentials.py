"""Credentials in texts: known patterns, and formats learned from examples.

The patterns find assigned secrets, access keys and long hexadecimal strings.
The credentials that each pattern labels also teach a grammar: they form a prefix
tree over character classes, states that go on and end alike are merged, and what
remains is a probabilistic automaton. Every long token is then scored by these
automata. Tokens that one of them explains far better than ordinary words are
reported as ``format``, whether a pattern knows them or not.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.components import stored
from marquee.sources.tables import read_table

KINDS = ("assign", "access", "hex", "format")
ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{12,}")  # every secret has one of these
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")  # tokens judged by their format

FIT_EXAMPLES = 1000  # distinct credentials of each pattern, and ordinary tokens, learned from at most
MIN_GAIN = 0.7       # log-likelihood over ordinary tokens, for each character
ALPHA = 0.01         # significance at which two states count as different
END = ""             # stands for the end of a token among its character classes

_CLASS = {**{c: "0" for c in "0123456789"}, **{c: "a" for c in "abcdef"}, **{c: "g" for c in "ghijklmnopqrstuvwxyz"},
          **{c: "A" for c in "ABCDEF"}, **{c: "G" for c in "GHIJKLMNOPQRSTUVWXYZ"}}


def _classes(token: str) -> str:
    return "".join(_CLASS.get(c, c) for c in token)


class Automaton(NamedTuple):
    """State ``i``: class -> (next state, log probability). ``ordinary``: log probability of a class in usual tokens."""

    states: list[dict[str, tuple[int, float]]]
    ordinary: dict[str, float]


class _Tree:
    """Prefix tree of class strings, whose states are merged step by step."""

    def __init__(self, tokens: list[str]):
        self.counts, self.edges = [Counter()], [{}]
        for token in tokens:
            at = 0
            for c in _classes(token):
                self.counts[at][c] += 1
                if c not in self.edges[at]:
                    self.edges[at][c] = len(self.edges)
                    self.counts.append(Counter())
                    self.edges.append({})
                at = self.edges[at][c]
            self.counts[at][END] += 1

    def compatible(self, a: int, b: int) -> bool:
        """Whether two states, and those that follow both, go on and end alike by Hoeffding's bound."""
        work = [(a, b)]
        while work:
            a, b = work.pop()
            n, m = self.counts[a].total(), self.counts[b].total()
            bound = math.sqrt(0.5 * math.log(2 / ALPHA)) * (n ** -0.5 + m ** -0.5)
            if any(abs(self.counts[a][k] / n - self.counts[b][k] / m) > bound for k in {*self.counts[a], *self.counts[b]}):
                return False
            work += [(self.edges[a][c], self.edges[b][c]) for c in self.edges[a].keys() & self.edges[b].keys()]
        return True

    def overlap(self, a: int, b: int) -> float:
        """Share of what follows that two states have in common."""
        n, m = self.counts[a].total(), self.counts[b].total()
        return sum(min(self.counts[a][k] / n, x / m) for k, x in self.counts[b].items())

    def fold(self, into: int, other: int) -> None:
        """Add a branch of the tree to a state and the states after it."""
        work = [(into, other)]
        while work:
            a, b = work.pop()
            self.counts[a].update(self.counts[b])
            for c, child in self.edges[b].items():
                if c in self.edges[a]:
                    work.append((self.edges[a][c], child))
                else:
                    self.edges[a][c] = child


def learn_format(credentials: list[str], ordinary: list[str]) -> Automaton | None:
    """Merge the prefix tree of ``credentials`` into an automaton; None without examples.

    The branch with most examples comes next. It joins the settled state that it
    resembles most, or becomes a settled state itself when it differs from all.
    """
    if not credentials:
        return None
    tree, settled = _Tree(credentials), {0: 0}
    while True:
        open_branches = [(-tree.counts[child].total(), place, c, state) for state, place in settled.items()
                         for c, child in tree.edges[state].items() if child not in settled]
        if not open_branches:
            break
        *_, c, state = min(open_branches)
        child = tree.edges[state][c]
        alike = [(tree.overlap(k, child), place, k) for k, place in settled.items()]
        same = next((k for share, _, k in sorted(alike, reverse=True) if share > 0 and tree.compatible(k, child)), None)
        if same is None:
            settled[child] = len(settled)
        else:
            tree.edges[state][c] = same
            tree.fold(same, child)
    states = [{c: (settled[tree.edges[k].get(c, k)], math.log(n / tree.counts[k].total()))
               for c, n in tree.counts[k].items()} for k in settled]
    usual = Counter("0aAgG") + Counter([END]) + Counter(c for token in ordinary for c in [*_classes(token), END])
    return Automaton(states, {c: math.log(n / usual.total()) for c, n in usual.items()})


def format_gain(automaton: Automaton, token: str) -> float:
    """Log-likelihood of the token's format over that of ordinary tokens, for each character."""
    at, gain = 0, 0.0
    for c in [*_classes(token), END]:
        step = automaton.states[at].get(c)
        if step is None:
            return -math.inf
        at = step[0]
        gain += step[1] - automaton.ordinary.get(c, -10.0)
    return gain / len(token)


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of the fixed patterns, in code points."""
    if not TOKEN.search(text):
        return []
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    for token in TOKEN.finditer(text):
        at, word = token.start(), token[0]
        found += [("access", at + m.start(), at + m.end()) for m in ACCESS.finditer(word) if len(m[0]) >= 18]
        if len(word) >= 16:
            found += [("hex", at + m.start(), at + m.end()) for m in HEX.finditer(word) if len(m[0]) >= 16]
    return found


def find_secrets(text: str | None, formats: list[Automaton]) -> list[tuple[str, int, int]]:
    """All spans by start, then kind. A ``format`` span is the credential alone and may lie in another span."""
    text = text or ""
    found = known_spans(text)
    if formats:
        found += [("format", *m.span()) for m in CANDIDATE.finditer(text)
                  if any(format_gain(f, m[0]) >= MIN_GAIN for f in formats)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def labelled_tokens(text: str | None) -> set[tuple[str, str]]:
    """``(pattern, token)`` of the long tokens in known credentials, and one other token as ``ordinary``."""
    text = text or ""
    spans = known_spans(text)
    found, usual = set(), None
    for m in CANDIDATE.finditer(text):
        kinds = {kind for kind, a, b in spans if a < m.end() and m.start() < b}
        found |= {(kind, m[0]) for kind in kinds}
        usual = usual if kinds or usual else m[0]
    return found | ({("ordinary", usual)} if usual else set())


def learn_from_documents(docs: DataFrame, text_col: str = "text") -> list[Automaton]:
    """One automaton for each fixed pattern, learned from what it labels in all documents.

    Of the distinct tokens of a pattern, ``FIT_EXAMPLES`` are learned from at most,
    those that come first by a hash.
    """
    @F.pandas_udf("array<struct<kind: string, token: string>>")
    def examples(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "token": t} for k, t in labelled_tokens(text)] for text in texts])

    tokens = stored(docs.select(F.inline(examples(F.col(text_col)))).distinct())
    first = {kind: [r["token"] for r in tokens.filter(F.col("kind") == kind)
                    .orderBy(F.xxhash64("token"), "token").limit(FIT_EXAMPLES).collect()]
             for kind in (*KINDS[:3], "ordinary")}
    ordinary = first.pop("ordinary")
    return [learn_format(found, ordinary) for found in first.values() if found]


def with_secrets(docs: DataFrame, formats: list[Automaton], text_col: str = "text") -> DataFrame:
    """``docs`` with ``secrets``, an array of ``(kind, start, end)``; empty for null and clean texts.

    A column that is already named ``secrets`` is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(formats)

    @F.pandas_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t, sent.value)] for t in texts])

    return docs.withColumn("secrets", scan(F.col(text_col)))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = with_secrets(docs, learn_from_documents(docs)).select("doc_id", "secrets")
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"] != "format")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(told(base).cast("binary"), 256).alias("base_sha256"),
                        told(F.col("secrets")).alias("spans"))
