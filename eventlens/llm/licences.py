"""Licences of the files of a tree, from notices in them or from the nearest licence file above.

Every line of every text that could match is compared to licence templates
by the cosine of sparse TF-IDF weights. A file without a notice of its own
inherits from the nearest folder on its path that has a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.storage import columns_named, settle

# Licence and a notice that states it, a line of a header or licence file.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License version 3"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("proprietary", "All rights reserved."),
]
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying)(\.[a-z]+)?$"
LEAST_COSINE = 0.7
WORD = re.compile(r"\w+")


class NoticeMatcher:
    """Cosine of lines to templates under given word weights."""

    def __init__(self, templates: list[tuple[str, str]], weights: dict[str, float], least: float = LEAST_COSINE):
        self.weights, self.least, self.templates = weights, least, []
        keys = set()
        for licence, text in templates:
            vector = self.vector(text)
            self.templates.append((licence, vector))
            # A line with none of these words can't reach the least cosine: the others' share of the length is too small.
            rest = 1.0
            for word in sorted(vector, key=lambda w: (-vector[w], w)):
                if rest < least ** 2:
                    break
                keys.add(word)
                rest -= vector[word] ** 2
        self.key = re.compile(rf"(?i)\b(?:{'|'.join(sorted(map(re.escape, keys)))})\b")

    def vector(self, line: str) -> dict[str, float]:
        """TF-IDF weights of a line, of unit length; words in no template weigh like the rarest ones."""
        rare = max(self.weights.values(), default=1.0)
        counts = Counter(WORD.findall(line.lower()))
        values = {w: n * self.weights.get(w, rare) for w, n in counts.items()}
        length = math.sqrt(sum(v * v for v in values.values())) or 1.0
        return {w: v / length for w, v in values.items()}

    def best(self, text: str | None) -> tuple[str | None, float]:
        """The licence whose template some line of the text is nearest to; ties go to the first line and template."""
        found, text, done = (None, 0.0), text or "", 0
        while hit := self.key.search(text, done):
            begin = text.rfind("\n", 0, hit.start()) + 1
            done = text.find("\n", hit.end())
            done = len(text) if done < 0 else done
            line = self.vector(text[begin:done])
            for licence, template in self.templates:
                cosine = sum(v * line.get(w, 0.0) for w, v in template.items())
                if cosine >= self.least and cosine > found[1] + 1e-9:
                    found = (licence, cosine)
        return found


def scan_licences(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Adds up what licence each row of ``files`` (``doc_id``, ``path``, ``text``) is under.

    Returns ``doc_id, path, licence, cosine, inherited_from``: the licence
    stated in the file with its cosine and a null ``inherited_from``, or that
    of the nearest licence file in a folder above, which is then named, or
    nulls. Of several licence files in one folder the nearest to a template
    counts, then the first path. Word weights come from all files. A null
    text or path states nothing and inherits nothing; rows that repeat come
    back as often.
    """
    files = columns_named(files, {"doc_id": "long", "path": "string", "text": "string"})
    terms = sorted({w for _, text in templates for w in WORD.findall(text.lower())})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, known, rows = Counter(), set(terms), 0
        for batch in batches:
            for text in batch["text"]:
                seen.update(known & set(WORD.findall((text or "").lower())))
            rows += len(batch)
        yield pd.DataFrame({"term": ["", *seen], "n": [rows, *seen.values()]})

    counts = {r["term"]: r["n"] for r in files.select("text").mapInPandas(count, "term string, n long")
              .groupBy("term").agg(F.sum("n").alias("n")).collect()}
    total = counts.pop("", 0)
    matcher = NoticeMatcher(templates, {w: math.log((total + 1) / (counts.get(w, 0) + 0.5)) + 0.1 for w in terms})

    def state(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            best = [matcher.best(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "path": batch["path"], "stated": [b[0] for b in best],
                                "cosine": [b[1] if b[0] else None for b in best]})

    own = settle(files.mapInPandas(state, "doc_id long, path string, stated string, cosine double"))
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    given = (own.filter(F.col("path").rlike(LICENCE_FILE) & F.col("stated").isNotNull()).groupBy(folder.alias("folder"))
             .agg(F.min_by(F.struct("stated", "path"), F.struct(-F.col("cosine"), "path")).alias("given")))
    # Only folders matter for inheritance, so each is looked up once however many files it holds.
    folders = own.filter("stated is null and path is not null").select(folder.alias("home")).distinct()
    steps = F.split("home", "/")
    above = folders.select("home", F.explode(F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.struct(
        n.alias("depth"), F.array_join(F.slice(steps, F.lit(1), n), "/").alias("folder")))).alias("up"))
    heirs = (above.select("home", "up.*").join(given, "folder").groupBy("home")
             .agg(F.max_by("given", "depth").alias("given")))
    return (own.withColumn("home", F.when(F.col("stated").isNull(), folder)).join(heirs, "home", "left")
            .select("doc_id", "path", F.coalesce("stated", "given.stated").alias("licence"), "cosine",
                    F.col("given.path").alias("inherited_from")))
