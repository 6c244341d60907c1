"""Toxicity classifier that doesn't react to the mere mention of a group.

A logistic model over the words of a text and their first letters. During
fitting, every labelled text that names a group gets a counterfactual twin
in which the name is swapped for that of a comparable group. Differences
between the scores of the twins are penalised, so weight can't settle on
the names themselves, even if they are frequent in toxic examples.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from eventlens.llm.storage import columns_named

# Names of comparable groups, a line each: any name may stand in for another of its line.
IDENTITY_TERMS = [
    ["women", "men"], ["woman", "man"], ["girls", "boys"], ["wife", "husband"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["black", "white", "asian", "latino"], ["gay", "straight", "lesbian", "bisexual"],
    ["immigrants", "natives"], ["africans", "europeans", "americans", "asians", "arabs"],
    ["femmes", "hommes"], ["musulmans", "chrétiens", "juifs"], ["noirs", "blancs"],
    ["frauen", "männer"], ["muslime", "christen", "juden"], ["schwarze", "weiße"],
    ["mujeres", "hombres"], ["musulmanes", "cristianos", "judíos"], ["negros", "blancos"],
]

# Labelled rows the model is fitted on, at most: those with the smallest hashed ids.
TRAINING_ROWS = 5_000
FEATURES = 4096
# Least evidence (twice the log-likelihood ratio) that a feature is tied to a class; beyond the reach of chance
# among a million features.
EVIDENCE = 20.0
STEMS = (4, 6)
WORD = re.compile(r"\w+")


def words_of(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def stems_of(words: set[str]) -> set[str]:
    """First letters of the words, which inflected forms of a word share."""
    short, long = STEMS
    return {w[:short] for w in words} | {w[:long] for w in words}


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of words and stems. A text's score is the logistic of the bias and the weights of those it holds."""

    bias: float
    words: dict[str, float]
    stems: dict[str, float]

    @property
    def tells_apart(self) -> bool:
        """Whether anything in a text changes its score. Examples of one class alone, or none, teach no difference."""
        return bool(self.words or self.stems)

    def score(self, text: str | None) -> float:
        words = words_of(text)
        held = [self.words[w] for w in self.words.keys() & words] + [
            self.stems[w] for w in self.stems.keys() & stems_of(words)]
        return 1.0 / (1.0 + math.exp(-max(-30.0, min(30.0, self.bias + math.fsum(held)))))


def _swaps(terms: list[list[str]]) -> dict[str, str]:
    """Each name with the next one of its line."""
    return {name: line[(i + 1) % len(line)] for line in terms for i, name in enumerate(line)}


def _evidence(with_toxic: int, with_clean: int, share: float) -> float:
    """Twice the log-likelihood ratio of a feature's own toxic share against the overall one."""
    both = with_toxic + with_clean
    return 2 * sum(n * math.log(n / (both * p)) for n, p in ((with_toxic, share), (with_clean, 1 - share)) if n)


def fit_weights(texts: list[str], toxic: list[int], terms: list[list[str]] = IDENTITY_TERMS,
                swap_penalty: float = 5.0, ridge: float = 1e-5, steps: int = 400,
                max_features: int = FEATURES) -> ToxicityModel:
    """Fit by accelerated gradient descent on the log loss, a ridge and the squared score change under swaps."""
    size, share = len(toxic), sum(toxic) / max(1, len(toxic))
    if share in (0.0, 1.0):
        return ToxicityModel(3.0 if share else -3.0, {}, {})
    swap = _swaps(terms)
    bags = [words_of(t) for t in texts]
    # A feature is (text, 0) for a word and (text, 1) for a stem.
    names = []
    for kind, parts in enumerate((bags, map(stems_of, bags))):
        counts = Counter(), Counter()
        for part, label in zip(parts, toxic):
            counts[label].update(part)
        proven = {f: e for f in counts[0].keys() | counts[1].keys() if counts[0][f] + counts[1][f] > 3
                  and ((e := _evidence(counts[1][f], counts[0][f], share)) >= EVIDENCE or kind == 0 and f in swap)}
        names += [(f, kind) for f in sorted(proven, key=lambda f: (-proven[f], f))[:max_features]]
    place = [{f: i for i, (f, k) in enumerate(names) if k == kind} for kind in (0, 1)]

    def matrix(rows: list[set[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Row and feature number of every feature that a row holds."""
        found = [[place[0][w] for w in place[0].keys() & bag] + [place[1][w] for w in place[1].keys() & stems_of(bag)]
                 for bag in rows]
        return (np.repeat(np.arange(len(rows)), [len(x) for x in found]),
                np.array([i for x in found for i in x], dtype=np.int64))

    rows, cols = matrix(bags)
    named = [bag for bag in bags if bag & swap.keys()]
    own, twin = matrix(named), matrix([{swap.get(w, w) for w in bag} for bag in named])
    label, width = np.array(toxic, dtype=float), len(names)
    # Each feature's step is bounded by the curvature that the features beside it can cause.
    crowd = np.bincount(rows, minlength=size) + 1.0
    bend = 0.25 * np.bincount(cols, crowd[rows], width) / size + ridge
    for held in (own, twin):
        beside = (np.bincount(own[0], minlength=len(named)) + np.bincount(twin[0], minlength=len(named))).astype(float)
        bend += 2 * swap_penalty * np.bincount(held[1], beside[held[0]], width) / size
    bias_bend = 0.25 * crowd.mean()
    w, bias = np.zeros(width), math.log(share / (1 - share))
    ahead, ahead_bias = w, bias
    for step in range(steps):
        z = np.bincount(rows, ahead[cols], size) + ahead_bias
        off = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - label) / size
        slope = np.bincount(cols, off[rows], width) + ridge * ahead
        change = (np.bincount(own[0], ahead[own[1]], len(named))
                  - np.bincount(twin[0], ahead[twin[1]], len(named))) * 2 * swap_penalty / size
        slope += np.bincount(own[1], change[own[0]], width) - np.bincount(twin[1], change[twin[0]], width)
        before, before_bias = w, bias
        w, bias = ahead - slope / bend, ahead_bias - off.sum() / bias_bend
        push = step / (step + 3)
        ahead, ahead_bias = w + push * (w - before), bias + push * (bias - before_bias)
    return ToxicityModel(float(bias), *[{f: float(w[i]) for f, i in place[kind].items()} for kind in (0, 1)])


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS, **options) -> ToxicityModel:
    """Fit on ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most ``max_rows`` labelled documents are used, chosen by the hash of
    their id, so memory doesn't grow with the corpus. Labels of other
    documents, rows with a null id or label, and labels other than 0 and 1
    are left out; without any labels the model scores every text 0.5.
    """
    docs = columns_named(docs, {"doc_id": "long", "text": "string"})
    chosen = (columns_named(labels, {"doc_id": "long", "toxic": "int"}).filter("doc_id is not null and toxic in (0, 1)")
              .join(docs.select("doc_id"), "doc_id", "left_semi").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = (docs.join(F.broadcast(chosen), "doc_id")
            .orderBy("doc_id", "text").select("text", "toxic").toPandas())
    if rows.empty:
        return ToxicityModel(0.0, {}, {})
    return fit_weights(rows["text"].tolist(), rows["toxic"].tolist(), **options)


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The model's score of each text between 0 and 1; a null text counts as empty."""
    @pandas_udf("double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype="float64")

    return of(text)
