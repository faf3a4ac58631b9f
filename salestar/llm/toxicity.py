"""Toxicity: a weighted lexicon matched by Aho-Corasick on folded text.

Folding undoes common disguises: letter case, look-alike letters of other
scripts, and digits or symbols standing for letters inside a word.  The lexicon
holds the words that labelled toxic texts use significantly more often than
others, each weighted by its log odds; phrases around such a word that clean
texts use are exceptions and cancel it.  A text's weight is divided by its
length, and an isotonic curve turns the result into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, field
from math import log

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letters of other scripts, with the Latin letters that they resemble; invisible characters go.
LOOK_ALIKES = str.maketrans("авеіјкмнорсѕтухԁɡոաαβεηικνορτυχωıⅼ", "abeijkmhopcstyxdgnwabenikvoptuxwil") | dict.fromkeys(map(ord, "­​‌‍⁠﻿"))
#: Digits and symbols, with the letters that they stand for inside a word.
LEET = str.maketrans("013457@$!", "oieastasi")
#: ASCII bytes by what a word can hold; all others separate words.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))
#: Texts that a task holds folded at once.
SIDE_BY_SIDE = 500
EDGE = "!$@.,;:?'\"()[]{}*#%&|<>-_/\\"
DISGUISED = regex.compile(r"[0-9@$!]\p{L}|\p{L}[0-9@$!]+\p{L}")


def fold(text: str) -> str:
    """The text's words in plain lower case, single-spaced, with a space at either end."""
    text = text.lower()
    if not text.isascii():
        text = text.translate(LOOK_ALIKES)
    if DISGUISED.search(text):
        text = " ".join(_undisguised(word) for word in text.split())
    return f" {b' '.join(text.encode().translate(WORD_BYTES).split()).decode()} "


def _undisguised(word: str) -> str:
    word = word.strip(EDGE)
    return word.translate(LEET) if any(c.isalpha() for c in word) and DISGUISED.search(word) else word


@dataclass
class Model:
    """Weights of the lexicon's words, exception phrases, and the curve from weight to probability."""

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    knots: list[float] = field(default_factory=lambda: [0.0])
    shares: list[float] = field(default_factory=lambda: [0.5])

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for word, weight in self.weights.items():
            found.add_word(f" {word} ", (len(word) + 2, weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 2, 0.0))
        if len(found):
            found.make_automaton()
        return found


def matched_weight(folded: str, automaton: ahocorasick.Automaton) -> tuple[float, int]:
    """Total weight and number of lexicon words outside exception phrases."""
    if not len(automaton):
        return 0.0, 0
    hits = [(end + 1 - size, end + 1, weight) for end, (size, weight) in automaton.iter(folded)]
    allowed = [(start, end) for start, end, weight in hits if weight == 0.0]
    total, count, excused = 0.0, 0, iter(sorted(allowed))
    span = next(excused, None)
    for start, end, weight in sorted(hits):
        if weight == 0.0:
            continue
        while span and span[1] < end:
            span = next(excused, None)
        if span and span[0] <= start:
            continue
        total, count = total + weight, count + 1
    return total, count


def density(total: float, words: int) -> float:
    """Weight per thousand words; short texts count as a hundred words longer, so that one word alone stays moderate."""
    return 1000.0 * total / (words + 100)


def _counted(texts: DataFrame, phrases_around: set[str] | None = None) -> DataFrame:
    """Per word (or per phrase of a given word and a neighbour): clean and toxic texts that hold it."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean, toxic = Counter(), Counter()
            for text, label in zip(batch.column("text"), batch.column("toxic").to_pylist(), strict=True):
                words = fold(text.as_py() or "").split()
                if phrases_around is not None:
                    words = [f"{a} {b}" for a, b in zip(words, words[1:], strict=False) if a in phrases_around or b in phrases_around]
                (toxic if label else clean).update(set(words))
            terms = list(clean | toxic)
            yield pa.RecordBatch.from_pydict(
                {"term": pa.array(terms, pa.string()), "clean": pa.array([clean[t] for t in terms], pa.int64()), "toxic": pa.array([toxic[t] for t in terms], pa.int64())}
            )

    rows = texts.select("text", "toxic").mapInArrow(count, "term string, clean long, toxic long")
    return rows.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def _evidence(share: float) -> F.Column:
    """Lower bound on minus the log of the chance to see a term's toxic texts if it were used like any other."""
    n, seen = F.col("clean") + F.col("toxic"), F.col("toxic") / (F.col("clean") + F.col("toxic"))
    part = lambda p, q: F.when(p > 0, p * F.log(p / q)).otherwise(0.0)
    return n * (part(seen, F.lit(share)) + part(1 - seen, F.lit(1 - share)))


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = 50_000, max_terms: int = 20_000, exceptions: Iterable[str] = ()) -> Model:
    """Learn lexicon, exceptions and probability curve from labelled texts.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``toxic``
    (rows with a null in either are ignored).  At most ``max_labelled`` rows,
    chosen by a hash of their id, are used; equal texts with equal labels count
    once, so copies lend no word weight.  Without both toxic and clean texts the
    lexicon is empty and every score is the share of toxic labels (a half without any).
    """
    chosen = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna()
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["text", "toxic"]).select("text", "toxic").checkpoint()
    sizes = {bool(r["toxic"]): r["count"] for r in texts.groupBy("toxic").count().collect()}
    total = sum(sizes.values())
    share = sizes.get(True, 0) / total if total else 0.5
    if not total or share in (0.0, 1.0):
        return Model({}, shares=[share])
    counts = _counted(texts).checkpoint()
    needed = log(max(counts.count(), 1) / 0.01)  # one false word in a hundred lexicons
    odds = F.log((F.col("toxic") + 0.5) / (sizes[True] + 1)) - F.log((F.col("clean") + 0.5) / (sizes[False] + 1))
    lexicon = counts.where((F.col("toxic") > share * (F.col("clean") + F.col("toxic"))) & (_evidence(share) > needed))
    weights = {r["term"]: r["w"] for r in lexicon.select("term", odds.alias("w")).orderBy(F.desc("w"), "term").limit(max_terms).collect()}
    excused = list(dict.fromkeys(fold(phrase).strip() for phrase in exceptions))
    if weights:
        phrases = _counted(texts, set(weights))
        calm = phrases.where((F.col("toxic") < share * (F.col("clean") + F.col("toxic"))) & (F.col("clean") >= 5))
        excused += [r["term"] for r in calm.orderBy(F.desc("clean"), "term").limit(max_terms).collect()]
    model = Model(weights, [phrase for phrase in excused if phrase])
    points = measure(texts, model).select("density", "toxic").toPandas()
    model.knots, model.shares = rising_curve(points["density"].to_numpy(), points["toxic"].to_numpy())
    return model


def rising_curve(x: np.ndarray, y: np.ndarray, blocks: int = 64) -> tuple[list[float], list[float]]:
    """Isotonic shares of ``y`` over ``x``: equal-sized blocks of equal or neighbouring x, pooled until they rise."""
    order = np.argsort(x, kind="stable")
    x, y = x[order], y[order]
    least = max(20, len(x) // blocks)
    pools: list[list[float]] = []  # from which x on, rows, positives
    start = 0
    while start < len(x):
        end = int(np.searchsorted(x, x[min(start + least, len(x)) - 1], "right"))
        if len(x) - end < least and x[end - 1] > x[start]:
            end = len(x)
        # A block begins halfway from the values before it.
        pools.append([float(x[start] + x[max(start - 1, 0)]) / 2, end - start, float(y[start:end].sum())])
        while len(pools) > 1 and pools[-2][2] * pools[-1][1] >= pools[-1][2] * pools[-2][1]:
            _, rows, positives = pools.pop()
            pools[-1][1] += rows
            pools[-1][2] += positives
        start = end
    return [p[0] for p in pools], [(p[2] + 0.5) / (p[1] + 1) for p in pools]


def measure(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Add ``density``, ``n_matches`` and ``score`` (0 to 1) for each whole text.

    A null or empty text has density 0 and the score of a text without matches.
    Existing columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(asdict(model))

    @F.arrow_udf("struct<density: double, n_matches: long, score: double>")
    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = Model(**shared.value)
        automaton, knots, shares = model.automaton(), np.array(model.knots), np.array(model.shares)
        for batch in (whole.slice(start, SIDE_BY_SIDE) for whole in batches for start in range(0, len(whole), SIDE_BY_SIDE)):
            folded = [fold(text.as_py() or "") for text in batch]
            found = [matched_weight(text, automaton) for text in folded]
            x = np.array([density(total, max(text.count(" ") - 1, 0)) for (total, _), text in zip(found, folded, strict=True)], float)
            score = shares[np.clip(np.searchsorted(knots, x, "right") - 1, 0, None)] if len(x) else x
            yield pa.StructArray.from_arrays([pa.array(x), pa.array([n for _, n in found], pa.int64()), pa.array(score, pa.float64())], ["density", "n_matches", "score"])

    found = docs.withColumn("__toxicity", measured(F.col(text_col)))
    return found.withColumns({name: F.col(f"__toxicity.{name}") for name in ("density", "n_matches", "score")}).drop("__toxicity")
