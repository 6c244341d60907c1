"""Secrets in text: fixed patterns, and a linear-chain conditional random field for what they miss.

The chain tags every token as the begin of a secret, its inside, or outside
of one. It weighs the token's shape, the words around it and features of
the whole text, and is decoded by Viterbi. A secret holds no white space, so
every run of other characters is a chain of its own; words without a digit
and of usual length are always outside, which leaves few chains in a text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from eventlens.llm.storage import columns_named

# Kinds of spans, in their order.
KINDS = ("assign", "access", "hex", "tagged")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
ASSIGN_LEAST, ACCESS_LEAST = 8, 16
# Parts of the names in ASSIGN; a text without any of them needs no search.
ASSIGN_HINTS = ("passw", "secret", "token", "api")

# Runs that may hold a secret: with a digit, or longer than words are.
RUN = re.compile(r"(?<!\S)(?=[^\s0-9]*[0-9]|\S{28})\S+")
TOKEN = re.compile(r"[A-Za-z0-9+/_-]+|[^\sA-Za-z0-9+/_-]")
WORD_BEFORE = re.compile(r"(\w+)\W*$")
OUTSIDE, BEGIN, INSIDE = range(3)

# Documents the chain learns from, at most: those with the smallest hashed ids.
TRAINING_DOCS = 5_000
TRAINING_CHAINS = 12_000
LONGEST_TRAINED = 24


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of everything the fixed patterns find, ordered by start, then kind."""
    found = []
    lower = text.lower()
    if any(hint in lower for hint in ASSIGN_HINTS):
        found += [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_LEAST]
    if "AKIA" in text:
        found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= ACCESS_LEAST]
    found += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _shape(token: str) -> str:
    """Character classes in a token, its length in steps of four, and how often digits and letters alternate."""
    classes = "".join(c for c, there in (("a", any("a" <= c <= "z" for c in token)), ("A", any("A" <= c <= "Z" for c in token)),
                                         ("0", any(c.isdigit() for c in token))) if there) or token[:1]
    turns = sum(a.isdigit() != b.isdigit() for a, b in zip(token, token[1:]))
    return f"{classes}|{min(len(token) // 4, 10)}|{min(turns, 4)}"


def chain_features(text: str, run: re.Match, tokens: list[re.Match], runs_in_text: int) -> list[list[str]]:
    """Features of each token of a run."""
    before = WORD_BEFORE.search(text[max(0, run.start() - 24):run.start()])
    context = before[1].lower() if before else ""
    dense = "many" if runs_in_text * 400 > len(text) else "few"
    parts = [t[0][:256] for t in tokens]
    shapes = [_shape(p) for p in parts]
    out = []
    for i, shape in enumerate(shapes):
        last = parts[i - 1].lower() if i else "^" + context
        next_one = parts[i + 1][:1] if i + 1 < len(parts) else "$"
        out.append(["shape " + shape, "classes " + shape.split("|")[0], "last " + last,
                    "word before last " + (parts[i - 2].lower() if i > 1 else "^" + context if i else ""),
                    "next " + next_one, "shape, next " + shape + next_one, "text " + dense, f"first {i == 0}"])
    return out


@dataclass(frozen=True)
class SecretTagger:
    """Weights of features and of tag changes. An untrained tagger, without weights, tags nothing."""

    weights: dict[str, tuple[float, float, float]] = field(default_factory=dict)
    changes: tuple[tuple[float, ...], ...] = ((0.0,) * 3,) * 3

    def decode(self, features: list[list[str]]) -> list[int]:
        """The most likely tags of a chain, by Viterbi. The chain starts outside, so it can't start inside a secret."""
        best, back = None, []
        for names in features:
            own = [0.0, 0.0, 0.0]
            for name in names:
                for tag, weight in enumerate(self.weights.get(name, ())):
                    own[tag] += weight
            if best is None:
                best = [own[OUTSIDE] + self.changes[OUTSIDE][OUTSIDE], own[BEGIN] + self.changes[OUTSIDE][BEGIN], -1e9]
                continue
            came = [max(range(3), key=lambda a, tag=tag: (
                best[a] + self.changes[a][tag] - 1e9 * (a == OUTSIDE and tag == INSIDE), -a)) for tag in range(3)]
            best = [best[a] + self.changes[a][tag] + own[tag] - 1e9 * (a == OUTSIDE and tag == INSIDE)
                    for tag, a in enumerate(came)]
            back.append(came)
        tags = [max(range(3), key=lambda t: (best[t], -t))]
        for came in reversed(back):
            tags.append(came[tags[-1]])
        return tags[::-1]

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Secrets the chain finds."""
        if not self.weights:
            return []
        runs, found = list(RUN.finditer(text)), []
        for run in runs:
            tokens = list(TOKEN.finditer(text, run.start(), run.end()))
            tags = self.decode(chain_features(text, run, tokens, len(runs)))
            for token, tag in zip(tokens, tags):
                if tag == BEGIN:
                    found.append(("tagged", token.start(), token.end()))
                elif tag == INSIDE:
                    found[-1] = ("tagged", found[-1][1], token.end())
        return found


def find_secrets(text: str | None, tagger: SecretTagger) -> list[tuple[str, int, int]]:
    """Pattern spans, and tagged spans that touch none of them, ordered by start, then kind."""
    text = text or ""
    fixed = pattern_spans(text)
    free = [s for s in tagger.spans(text) if not any(a < s[2] and s[1] < b for _, a, b in fixed)]
    return sorted(fixed + free, key=lambda s: (s[1], KINDS.index(s[0])))


def fit_tagger(texts: list[str], steps: int = 120, ridge: float = 1e-4, chains: int = TRAINING_CHAINS) -> SecretTagger:
    """Learn from texts whose secrets are those the fixed patterns find.

    Maximises the likelihood of whole tag sequences. Since features only
    describe shape and surroundings, the chain also recognises secrets that
    stand in other forms than the patterns expect. Chains longer than
    ``LONGEST_TRAINED`` tokens are cut for training only.
    """
    taught = {True: [], False: []}
    for text in texts:
        values = [(m.start(2), m.end(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_LEAST]
        values += [(a, b) for kind, a, b in pattern_spans(text) if kind != "assign"]
        runs = list(RUN.finditer(text))
        for run in runs:
            tokens = list(TOKEN.finditer(text, run.start(), run.end()))[:LONGEST_TRAINED]
            inside = [next((a for a, b in values if a < t.end() and t.start() < b), None) for t in tokens]
            tags = [OUTSIDE if own is None else INSIDE if i and inside[i - 1] == own else BEGIN
                    for i, own in enumerate(inside)]
            kept = taught[any(tags)]
            if len(kept) < chains // 2:
                kept.append((chain_features(text, run, tokens, len(runs)), tags))
    if not taught[True]:
        return SecretTagger()
    rows = taught[True] + taught[False]
    place: dict[str, int] = {}
    owners, cols = [], []
    for row, (features, _) in enumerate(rows):
        for at, names in enumerate(features):
            owners += [row * LONGEST_TRAINED + at] * len(names)
            cols += [place.setdefault(name, len(place)) for name in names]
    owners, cols, size = np.array(owners), np.array(cols), len(rows)
    lengths = np.array([len(tags) for _, tags in rows])
    truth = np.zeros((size, LONGEST_TRAINED), dtype=np.int64)
    for row, (_, tags) in enumerate(rows):
        truth[row, :len(tags)] = tags
    there = np.arange(LONGEST_TRAINED) < lengths[:, None]
    wanted = np.eye(3)[truth] * there[:, :, None]
    barred = np.zeros((3, 3))
    barred[OUTSIDE, INSIDE] = -1e9
    first = barred[OUTSIDE]

    def total(x: np.ndarray, axis: int) -> np.ndarray:
        top = x.max(axis=axis, keepdims=True)
        return np.log(np.exp(x - top).sum(axis=axis)) + np.squeeze(top, axis)

    pairs_wanted = np.einsum("nta,ntb->ab", wanted[:, :-1], wanted[:, 1:])
    pairs_wanted[OUTSIDE] += wanted[:, 0].sum(axis=0)
    weights, changes = np.zeros((len(place), 3)), np.zeros((3, 3))
    moments = [np.zeros_like(weights), np.zeros_like(weights), np.zeros_like(changes), np.zeros_like(changes)]
    for step in range(1, steps + 1):
        own = np.stack([np.bincount(owners, weights[cols, tag], size * LONGEST_TRAINED) for tag in range(3)], axis=1)
        own = own.reshape(size, LONGEST_TRAINED, 3)
        move = changes + barred
        ahead, behind = np.zeros_like(own), np.zeros_like(own)
        ahead[:, 0] = own[:, 0] + changes[OUTSIDE] + first
        for t in range(1, LONGEST_TRAINED):
            ahead[:, t] = total(ahead[:, t - 1, :, None] + move, 1) + own[:, t]
        for t in range(LONGEST_TRAINED - 2, -1, -1):
            on = total(move + (own[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
            behind[:, t] = np.where(there[:, t + 1, None], on, 0.0)
        whole = total(ahead[np.arange(size), lengths - 1], 1)
        likely = np.exp(ahead + behind - whole[:, None, None]) * there[:, :, None]
        pairs = np.exp(ahead[:, :-1, :, None] + move + (own + behind)[:, 1:, None, :] - whole[:, None, None, None])
        pairs = (pairs * there[:, 1:, None, None]).sum(axis=(0, 1))
        pairs[OUTSIDE] += likely[:, 0].sum(axis=0)
        off = (likely - wanted).reshape(-1, 3)
        slope = np.stack([np.bincount(cols, off[owners, tag], len(place)) for tag in range(3)], axis=1) / size
        # Adam: steps scaled by running means of the slope and its square.
        for values, slopes, mean, square in ((weights, slope + ridge * weights, *moments[:2]),
                                             (changes, (pairs - pairs_wanted) / size + ridge * changes, *moments[2:])):
            mean += 0.1 * (slopes - mean)
            square += 0.01 * (slopes ** 2 - square)
            values -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    return SecretTagger({name: tuple(weights[i].tolist()) for name, i in place.items()}, tuple(map(tuple, changes.tolist())))


def fit_secret_tagger(docs: DataFrame, max_docs: int = TRAINING_DOCS, **options) -> SecretTagger:
    """Fit on at most ``max_docs`` rows of ``docs`` (``doc_id``, ``text``), chosen by the hash of their id."""
    chosen = (columns_named(docs, {"doc_id": "long"}).filter("doc_id is not null").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs))
    rows = columns_named(docs, {"doc_id": "long", "text": "string"}).join(F.broadcast(chosen), "doc_id")
    # Only texts with a run worth tagging teach anything.
    rows = rows.filter(F.col("text").rlike("[0-9]|AKIA")).orderBy("doc_id", "text").select("text").toPandas()
    return fit_tagger(rows["text"].tolist(), **options)


def secret_spans(tagger: SecretTagger, text: Column) -> Column:
    """Array of ``kind, start, end`` of the secrets in each text: code points, end exclusive. A null text has none."""
    @pandas_udf("array<struct<kind string, start long, end long>>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t, tagger)] for t in texts],
                            dtype="object")

    return of(text)


def redact_secrets(tagger: SecretTagger, text: Column, mark: str = "[SECRET]") -> Column:
    """Each text with its secrets replaced by ``mark``; overlapping ones by a single mark. Null stays null."""
    @pandas_udf("string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([t if t is None else _redacted(t, find_secrets(t, tagger), mark) for t in texts], dtype="object")

    return of(text)


def _redacted(text: str, spans: list[tuple[str, int, int]], mark: str) -> str:
    out, end = [], 0
    for _, a, b in spans:
        if a >= end:
            out += [text[end:a], mark]
        end = max(end, b)
    return "".join(out) + text[end:]
