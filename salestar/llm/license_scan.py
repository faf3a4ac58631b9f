"""Licences of files: match headers and licence files to templates, and let directories pass theirs on.

Every line of a text, and the text as a whole, is a sparse TF-IDF vector over its
words; its licence is the template with the highest cosine, if high enough.  A text
that resembles a template as a whole is a licence file and covers its
directory.  A file without a licence of its own takes that of the nearest directory above
it, found by joining directories with their ancestors.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from math import log, sqrt

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Statements by which files declare common licences.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
WORD = regex.compile(r"[\p{L}\p{N}]+(?:\.[0-9]+)*")


class Templates:
    """TF-IDF vectors of the templates; a word that none of them holds has the highest weight."""

    def __init__(self, texts: Mapping[str, str]) -> None:
        counts = {name: Counter(WORD.findall(text.lower())) for name, text in texts.items()}
        held = Counter(word for count in counts.values() for word in count)
        self.weights = {word: log((1 + len(counts)) / (1 + n)) + 1 for word, n in held.items()}
        self.unknown = log(1 + len(counts)) + 1
        self.vectors = {name: {word: n * self.weights[word] for word, n in count.items()} for name, count in counts.items()}
        self.norms = {name: sqrt(sum(v * v for v in vector.values())) for name, vector in self.vectors.items()}

    def nearest(self, text: str) -> tuple[float, str | None]:
        """Highest cosine and its template; 0 and None for a text that shares no word with any."""
        counts = Counter(WORD.findall(text.lower()))
        known = {word: n * self.weights[word] for word, n in counts.items() if word in self.weights}
        if not known:
            return 0.0, None
        norm = sqrt(sum(v * v for v in known.values()) + sum((n * self.unknown) ** 2 for word, n in counts.items() if word not in known))
        return max((sum(v * vector.get(word, 0.0) for word, v in known.items()) / norm / self.norms[name], name) for name, vector in self.vectors.items())


def find_statements(files: DataFrame, templates: Mapping[str, str] = TEMPLATES, least: float = 0.7) -> DataFrame:
    """Add ``license`` (or null), its ``cosine``, and ``covers``: whether the whole text is the licence."""
    texts = dict(templates)

    @F.arrow_udf("struct<license: string, cosine: double, covers: boolean>")
    def scanned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = Templates(texts)
        for batch in batches:
            rows = []
            for text in batch.to_pylist():
                cosine, name = max((known.nearest(line) for line in (text or "").split("\n")), key=lambda found: found[0])
                whole, whole_name = known.nearest(text or "") if cosine >= least / 2 else (0.0, None)
                if whole > cosine:
                    cosine, name = whole, whole_name
                rows.append((name if cosine >= least else None, cosine, whole >= least))
            yield pa.StructArray.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.float64()), pa.array([r[2] for r in rows], pa.bool_())], ["license", "cosine", "covers"])

    return files.withColumn("__found", scanned("text")).select("*", "__found.*").drop("__found")


def directory(path: Column) -> Column:
    """The part of a path before its last slash; empty at the top."""
    return F.regexp_extract(path, r"(?s)^(.*)/[^/]*$", 1)


def scan(files: DataFrame, templates: Mapping[str, str] = TEMPLATES) -> DataFrame:
    """Add to each file (``path``, ``text``) its ``license``, and ``inherited_from`` if a directory gave it.

    A directory with several licence files has the licence that most resembles its
    template, the first by path among equals.  A file without text or path has no statement;
    one without path inherits only from the top directory.
    """
    found = find_statements(files, templates).withColumn("directory", directory(F.coalesce("path", F.lit("")))).drop("text").checkpoint()
    covering = found.where("covers").groupBy(F.col("directory").alias("above")).agg(F.max_by("license", F.struct("cosine", "path")).alias("given"))
    parts = F.split("directory", "/")
    above = F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above"))))
    reach = found.select("directory").distinct().select("directory", above.alias("up")).select("directory", "up.*")
    nearest = reach.join(covering, "above").groupBy("directory").agg(F.max(F.struct("depth", "above", "given")).alias("up"))
    joined = found.join(nearest, "directory", "left")
    own = F.col("license").isNotNull()
    return joined.withColumns({"license": F.coalesce("license", "up.given"), "inherited_from": F.when(~own, F.col("up.above"))}).drop("up", "directory", "covers")
