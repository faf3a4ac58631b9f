"""Phrase mining: word sequences that occur together more often than apart, counted from sorted suffixes.

Every word starts a suffix: itself and the words after it, up to the longest phrase
and never past a punctuation mark.  Tasks reduce their texts to distinct suffixes
with counts and deal them, by the leading words, to ranges of one global order of
suffixes.  Within a range, a multikey three-way quicksort moves pointers to the
suffixes: a part whose first ``k`` words are equal is all occurrences of one phrase,
so its size is the phrase's count, and parts below the least count are abandoned
unsorted.  Only a phrase whose suffixes span the border of two ranges is counted in
parts, which are added up.  A very frequent leading word thus spreads over many ranges.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salestar.llm.storage import stored

#: Words of the longest phrase; four word numbers of 16 bits fill one integer.
LONGEST = 4
WORD_BITS = np.uint64(16)
LAST_NUMBER = (1 << 16) - 1
#: Distinct words that a task numbers before it passes its suffixes on.
MOST_WORDS = LAST_NUMBER
#: Words of one text that are numbered together.
STRETCH = 60_000
#: Bytes of text whose suffixes make up one range.
RANGE_BYTES = 16_000_000
#: Suffixes per range that a sample should hold to place the ranges' borders; results do not depend on it.
SAMPLED = 200
#: Punctuation and line ends part a text; spaces and tabs part words.  A full stop stands for every break.
BREAKS = b".,;:!?\n\x0b\x0c\r"
PLAIN = bytes.maketrans(BREAKS + b"\t" + bytes(range(65, 91)), b"." * len(BREAKS) + b" " + bytes(range(97, 123)))

BLOCK = "lang string, range int, words binary, suffixes binary, counts binary"
COUNTED = "lang string, phrase string, size int, a long"


class Suffixes:
    """Suffixes of texts in one language, as packed numbers of their words."""

    def __init__(self) -> None:
        self.numbers: dict[bytes, int] = defaultdict(count().__next__)
        self.numbers[b"."]  # 0: a break, and nothing
        self.packed: list[np.ndarray] = []

    def add(self, words: list[bytes], own: int) -> None:
        """Add the suffixes that start at the first ``own`` words."""
        numbers = np.fromiter(map(self.numbers.__getitem__, words), np.uint64, len(words))
        numbers = np.append(numbers, np.zeros(LONGEST, np.uint64))
        suffix, going = np.zeros(own, np.uint64), np.ones(own, bool)
        for place in range(LONGEST):
            word = numbers[place : place + own]
            going = going & (word > 0)
            suffix = suffix << WORD_BITS | np.where(going, word, np.uint64(0))
        self.packed.append(suffix[suffix > 0])

    def blocks(self, borders: np.ndarray) -> Iterator[tuple[int, bytes, bytes, bytes]]:
        """Range, words, distinct suffixes and their counts, for every range that has any."""
        words = np.array([*self.numbers, b""], object)[:-1]
        suffixes, counts = np.unique(np.concatenate(self.packed), return_counts=True)
        part = np.searchsorted(borders, route(suffixes, words), "right")
        order = np.argsort(part, kind="stable")
        starts = np.flatnonzero(np.diff(part[order], prepend=-1))
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(order)], strict=True):
            rows = order[start:end]
            columns = unpack(suffixes[rows])
            used = np.zeros(len(words), bool)
            used[0] = True
            for column in columns:
                used[column] = True
            renumbered = (np.cumsum(used) - 1).astype(np.uint64)
            packed = np.zeros(len(rows), np.uint64)
            for column in columns:
                packed = packed << WORD_BITS | renumbered[column]
            yield int(part[rows[0]]), b" ".join(words[used]), packed.tobytes(), counts[rows].astype(np.uint32).tobytes()


def unpack(suffixes: np.ndarray) -> list[np.ndarray]:
    """The word numbers at each place of the suffixes."""
    return [(suffixes >> np.uint64(16 * place) & np.uint64(LAST_NUMBER)).astype(np.int64) for place in reversed(range(LONGEST))]


def route(suffixes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Place of each suffix in the global order: 16 bits of each of its words' hashes, leading word first."""
    hashes = np.array([0, *(zlib.crc32(word) & LAST_NUMBER for word in words[1:])], np.uint64)
    place = np.zeros(len(suffixes), np.uint64)
    for column in unpack(suffixes):
        place = place << WORD_BITS | hashes[column]
    return place


def text_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Suffixes]]:
    """The suffixes of all texts of a task, by language, whenever the words of one no longer fit its numbers."""
    held: dict[str, Suffixes] = defaultdict(Suffixes)
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
            words = text.as_py().encode().translate(PLAIN).replace(b".", b" . ").split()
            for start in range(0, len(words), STRETCH):
                stretch = words[start : start + STRETCH + LONGEST - 1]
                if len(held[lang].numbers) + len(stretch) > MOST_WORDS and len(held[lang].numbers.keys() | set(stretch)) > MOST_WORDS:
                    yield lang, held.pop(lang)
                held[lang].add(stretch, min(STRETCH, len(words) - start))
    yield from held.items()


class PhraseSort:
    """Counts the phrases of one range by a multikey three-way quicksort of pointers to its suffixes."""

    def __init__(self, columns: list[np.ndarray], counts: np.ndarray, least: int) -> None:
        self.columns, self.counts, self.least = columns, counts, least
        #: Pointer to a suffix that starts with the phrase, the phrase's length, its count.
        self.found: list[tuple[int, int, int]] = []

    def sort(self) -> None:
        parts = [(np.arange(len(self.counts)), 0)]
        while parts:
            pointers, depth = parts.pop()
            word = self.columns[depth][pointers]
            pivot = word[len(word) // 2]
            if pivot == 0:  # suffixes that have ended hold no longer phrase
                parts += self.worth(pointers[word > 0], depth)
                continue
            equal = word == pivot
            if equal.all():
                self.equal(pointers, depth, parts)
                continue
            parts += self.worth(pointers[word < pivot], depth) + self.worth(pointers[word > pivot], depth)
            equals = pointers[equal]
            if self.worth(equals, depth):
                self.equal(equals, depth, parts)

    def worth(self, pointers: np.ndarray, depth: int) -> list[tuple[np.ndarray, int]]:
        """The part, unless it is too small to hold a phrase."""
        return [(pointers, depth)] if len(pointers) >= self.least or self.counts[pointers].sum() >= self.least else []

    def equal(self, pointers: np.ndarray, depth: int, parts: list) -> None:
        self.found.append((int(pointers[0]), depth + 1, int(self.counts[pointers].sum())))
        if depth + 1 < LONGEST:
            parts.append((pointers, depth + 1))


def count_range(blocks: pa.Table, lower: int | None, upper: int | None, least: int) -> pa.Table:
    """Counts of the phrases of one language whose suffixes lie in one range, and of all its words."""
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    numbers[b"."]
    columns, places, counts = [], [], []
    for words, suffixes, times in zip(*(blocks.column(name).to_pylist() for name in ("words", "suffixes", "counts")), strict=True):
        own = np.array([*words.split(b" "), b""], object)[:-1]
        packed = np.frombuffer(suffixes, np.uint64)
        known = np.fromiter(map(numbers.__getitem__, own), np.int32, len(own))
        columns.append(np.stack([known[column] for column in unpack(packed)]))
        places.append(route(packed, own))
        counts.append(np.frombuffer(times, np.uint32).astype(np.int64))
    columns, place, weight = list(np.concatenate(columns, 1)), np.concatenate(places), np.concatenate(counts)
    search = PhraseSort(columns, weight, least)
    search.sort()
    words = np.array([*numbers, b""], object)[:-1]
    phrases, sizes, totals = [""], [0], [int(weight.sum())]

    def shared(pointers: np.ndarray, size: int) -> np.ndarray:
        """Whether suffixes that start with the same ``size`` words may also lie in a neighbouring range."""
        bits = np.uint64(16 * (LONGEST - size))
        start, touches = place[pointers] >> bits, np.zeros(len(pointers), bool)
        for border in (lower, upper):
            if border is not None:
                touches |= start == np.uint64(border) >> bits
        return touches

    def report(pointers: np.ndarray, size: int, counts: np.ndarray) -> None:
        phrases.extend(b" ".join(phrase).decode() for phrase in zip(*(words[column[pointers]] for column in columns[:size]), strict=True))
        sizes.extend([size] * len(pointers))
        totals.extend(counts.tolist())

    found = np.array(search.found, np.int64).reshape(-1, 3)
    for size in range(1, LONGEST + 1):
        pointers, _, total = found[found[:, 1] == size].T
        whole = ~shared(pointers, size)
        report(pointers[whole], size, total[whole])
        rows = np.flatnonzero(columns[size - 1] > 0)
        rows = rows[shared(rows, size)]
        group = np.zeros(len(rows), np.int64)
        for column in columns[:size]:
            _, first, group = np.unique(group * len(words) + column[rows], return_index=True, return_inverse=True)
        report(rows[first], size, np.bincount(group, weight[rows], len(first)).astype(np.int64))
    lang = blocks.column("lang")[0].as_py()
    return pa.table({"lang": pa.array([lang] * len(sizes), pa.string()), "phrase": phrases, "size": pa.array(sizes, pa.int32()), "a": pa.array(totals, pa.int64())})


def range_borders(texts: DataFrame) -> np.ndarray:
    """Borders that part the suffixes of all texts into ranges of similar size, from a sixteenth of each text."""
    n_bytes = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    ranges = 1 + n_bytes // RANGE_BYTES
    if ranges == 1:
        return np.empty(0, np.uint64)
    every = RANGE_BYTES // (16 * 8 * SAMPLED)  # a word and its space take about eight bytes

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, suffixes in text_suffixes(batches):
            words = np.array([*suffixes.numbers, b""], object)[:-1]
            places = route(np.concatenate(suffixes.packed), words)
            yield pa.RecordBatch.from_arrays([pa.array([places[::every].tobytes()], pa.binary())], ["places"])

    part = F.ceil(F.char_length("text") / 16).cast("int")
    start = 1 + F.pmod(F.xxhash64("text"), F.greatest(F.char_length("text") - part, F.lit(1))).cast("int")
    rows = texts.select("lang", F.substring("text", start, part).alias("text")).mapInArrow(sampled, "places binary").toLocalIterator()
    places = np.sort(np.concatenate([np.empty(0, np.uint64), *(np.frombuffer(row["places"], np.uint64) for row in rows)]))
    return np.unique(places[np.arange(1, ranges) * len(places) // ranges]) if len(places) else places


def count_phrases(docs: DataFrame, least: int, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang``, ``phrase`` (its words, joined by spaces), ``size`` (1 to 4 words) and ``a``, its occurrences.

    Phrases with fewer than ``least`` occurrences are left out.  The row of ``size`` 0
    holds the number of all words of a language.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    borders = range_borders(texts)
    shared = texts.sparkSession.sparkContext.broadcast(borders)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, suffixes in text_suffixes(batches):
            for part, words, packed, counts in suffixes.blocks(shared.value):
                yield pa.RecordBatch.from_pydict({"lang": [lang], "range": pa.array([part], pa.int32()), "words": [words], "suffixes": [packed], "counts": [counts]})

    def counted(key: tuple, blocks: pa.Table) -> pa.Table:
        part, ends = key[1].as_py(), shared.value
        return count_range(blocks, int(ends[part - 1]) if part else None, int(ends[part]) if part < len(ends) else None, least)

    parts = texts.mapInArrow(deal, BLOCK).groupBy("lang", "range").applyInArrow(counted, COUNTED)
    return parts.groupBy("lang", "phrase", "size").agg(F.sum("a").alias("a")).where((F.col("a") >= least) | (F.col("size") == 0))


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, absorbed: int = 80, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of two to four words of each language, by how firmly their parts belong together.

    A phrase with ``a`` occurrences, cut into a beginning with ``l`` and a rest with ``r``
    occurrences, scores ``floor(2000000 * a / (l + r))``; its lowest-scoring cut counts,
    ties to the shortest beginning.  A phrase goes if a longer one around it has at least
    ``absorbed`` percent of its occurrences.  Returns ``lang``, ``rank``, ``phrase``, ``a``,
    ``l``, ``r``, ``n`` (words of the language) and ``score``.  A null language is
    ``und``; null and empty texts hold no phrase.
    """
    counts = stored(count_phrases(docs, least, text_col, lang_col), "phrase_counts")
    phrases = counts.where("size > 1").withColumn("words", F.split("phrase", " "))

    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")
    cuts = phrases.select("lang", "phrase", "a", "size", "words", cut)
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice("words", 1, F.col("k")), " ").alias("first"), F.array_join(F.slice("words", F.col("k") + 1, F.col("size") - F.col("k")), " ").alias("rest"))
    beginning = counts.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    rest = counts.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r"))
    score = F.expr("cast(2000000 as decimal(10,0)) * cast(a as decimal(19,0)) div (l + r)")
    scored = cuts.join(beginning, ["lang", "first"]).join(rest, ["lang", "rest"]).withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    length = F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length")
    inner = phrases.where("size > 2").select("lang", "a", "size", "words", length)
    inner = inner.select("lang", "a", "words", "length", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start"))
    around = inner.groupBy("lang", F.array_join(F.slice("words", F.col("start"), F.col("length")), " ").alias("phrase")).agg(F.max("a").alias("around"))
    kept = lowest.join(around, ["lang", "phrase"], "left").where(F.col("around").isNull() | (100 * F.col("around") < absorbed * F.col("a")))

    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    best = kept.withColumn("rank", rank).where(F.col("rank") <= top)
    n = counts.where("size = 0").select("lang", F.col("a").alias("n"))
    return best.join(n, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
