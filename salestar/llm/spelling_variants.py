"""Spelling variants: words of a corpus that one inserted, deleted or replaced character turns into each other.

Two words are one edit apart when their common prefix and their common suffix
together reach the length of the longer word minus one.  So one of the two covers
half of that length: words meet in blocks of equal beginnings and in blocks of equal
ends.  Inside a block, words lie as rows of padded code-point matrices, and tiles of
rows are compared with each other densely, column by column from both sides.  Blocks
too large for one task are dealt to several as pairs of slices.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salestar.llm.storage import stored

#: What counts as a word: runs of basic Latin letters and of the Latin-1 range that holds the accented ones.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
#: Distinct words that a worker counts before it passes them on.
HELD = 500_000
#: Words of a block that one task compares with as many others.
SLICE = 8192
#: Words in a side of a tile, and tiles compared at once.
TILE, TILES = 64, 32
#: Characters in the matrices that a task holds at once, unless a single block has more.
CELLS = 4_000_000


def count_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", typo_every: int = 0) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, in lower case (A-Z only).

    With ``typo_every``, words get typing errors that are the same in every run: where
    that number divides the CRC-32 ``h`` of ``<id>:<word>``, the character at ``h`` modulo
    the word's length is left out.  It serves to measure how well variants are found.
    A null text has no words; a null id is written as an empty string.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                words = Counter(WORD.findall(text.as_py().encode().lower().decode()))
                if typo_every:
                    start = zlib.crc32(f"{doc_id.as_py()}:".encode())
                    for word in [w for w in words if not zlib.crc32(w.encode(), start) % typo_every]:
                        at = zlib.crc32(word.encode(), start) % len(word)
                        held[word[:at] + word[at + 1 :]] += words.pop(word)
                held.update(words)
                if len(held) > HELD:
                    yield _counts(held)
                    held = Counter()
        yield _counts(held)

    texts = docs.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.coalesce(text_col, F.lit("")))
    return texts.mapInArrow(tally, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _counts(held: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])


def near_pairs(words: DataFrame) -> DataFrame:
    """Every pair ``a``, ``b`` of distinct words (column ``word``, no repeats) that are one edit apart, once.

    Empty and null words are near nothing.
    """
    length = F.char_length("word")
    # A word is the longer one of a pair, of equal length, or one shorter.
    blocks = words.where("word <> ''").select("word", F.explode(F.array(length, length + 1)).alias("longer"))
    half = F.floor(F.col("longer") / 2).cast("int")  # at least half of ``longer - 1`` characters, rounded up
    start, end = F.left("word", half), F.right("word", half)
    keys = [F.struct(F.lit(by_end).alias("by_end"), part.alias("part")) for by_end, part in ((False, start), (True, end))]
    blocks = blocks.select("word", "longer", F.explode(F.array(*keys)).alias("key")).select("word", "longer", "key.*")
    key = ["longer", "by_end", "part"]
    sizes = blocks.groupBy(*key).agg(F.ceil(F.count("*") / SLICE).cast("int").alias("slices")).where("slices > 1")
    sliced = blocks.join(sizes, key, "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), F.col("slices")).cast("int")
    dealt = sliced.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    dealt = dealt.select("word", *key, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own")
    place = [*key, "low", "high"]
    return dealt.repartition(*place).sortWithinPartitions(*place).mapInArrow(_compare_blocks, "a string, b string")


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs of rows sorted by block; rows of a block that the next batch may continue wait for it."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*waiting, batch])
        new_block = np.flatnonzero(_block_starts(table))
        done = int(new_block[-1]) if len(new_block) else 0
        yield from _near_in_parts(table.slice(0, done))
        waiting = table.slice(done).to_batches()
    if waiting:
        yield from _near_in_parts(pa.Table.from_batches(waiting))


def _near_in_parts(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Near pairs of whole blocks, a few at a time where very long words would need large matrices."""
    starts, lengths = [*np.flatnonzero(_block_starts(table)).tolist(), len(table)], table.column("longer").to_numpy()
    begin = 0
    for start, end in pairwise(starts):
        if start > begin and (end - begin) * int(lengths[end - 1]) > CELLS:
            yield from _near(table.slice(begin, start - begin))
            begin = start
    if len(table):
        yield from _near(table.slice(begin))


def _block_starts(table: pa.Table) -> np.ndarray:
    starts = np.zeros(len(table), bool)
    starts[:1] = True
    for name in ("longer", "by_end", "part", "low", "high"):
        values = table.column(name).to_numpy()
        starts[1:] |= values[1:] != values[:-1]
    return starts


def _near(table: pa.Table) -> Iterator[pa.RecordBatch]:
    words = table.column("word").to_numpy()
    longer, by_end, low, high, own = (table.column(name).to_numpy() for name in ("longer", "by_end", "low", "high", "own"))
    block = np.cumsum(_block_starts(table))
    size = np.fromiter(map(len, words), np.int64, len(words))
    width = int(size.max())
    rows = -(-len(words) // TILE) * TILE
    # Code points from the left and from the right, padded with zeros to whole tiles.
    from_left = np.zeros((rows, width), np.uint32)
    from_left[: len(words)] = np.array(words, f"U{width}").view(np.uint32).reshape(-1, width)
    from_right = np.zeros_like(from_left)
    at = size[:, None] - 1 - np.arange(width)
    from_right[: len(words)] = np.where(at >= 0, np.take_along_axis(from_left[: len(words)], np.maximum(at, 0), 1), 0)

    def tiles(values: np.ndarray, fill: int) -> np.ndarray:
        padded = np.full((rows, *values.shape[1:]), fill, values.dtype)
        padded[: len(values)] = values
        return padded.reshape(-1, TILE, *values.shape[1:])

    left, right = from_left.reshape(-1, TILE, width), from_right.reshape(-1, TILE, width)
    blocks, sizes, longest, ends, owner = tiles(block, 0), tiles(size, 0), tiles(longer, 0), tiles(by_end, 0), tiles(own, 0)
    apart = tiles(low != high, 0)
    # A tile meets itself and the later ones that still hold words of its last block.
    last = np.searchsorted(block, block[np.minimum(np.arange(1, len(left) + 1) * TILE, len(block)) - 1], "right") - 1
    reach = last // TILE - np.arange(len(left)) + 1
    one = np.repeat(np.arange(len(left)), reach)
    other = one + np.arange(len(one)) - np.repeat(np.cumsum(reach) - reach, reach)
    for begin in range(0, len(one), TILES):
        a, b = one[begin : begin + TILES], other[begin : begin + TILES]
        candidates = blocks[a][:, :, None] == blocks[b][:, None, :]
        candidates &= (blocks[a] > 0)[:, :, None]
        candidates &= (a * TILE)[:, None, None] + np.arange(TILE)[:, None] < (b * TILE)[:, None, None] + np.arange(TILE)
        # Two slices of a block meet here; each slice meets itself elsewhere.
        candidates &= ~apart[a][:, :, None] | (owner[a][:, :, None] != owner[b][:, None, :])
        candidates &= np.maximum(sizes[a][:, :, None], sizes[b][:, None, :]) == longest[a][:, :, None]
        prefix, suffix = _common(left[a], left[b], candidates), _common(right[a], right[b], candidates)
        longest_here = longest[a][:, :, None]
        candidates &= prefix + suffix >= longest_here - 1
        # Words that share both halves meet twice; the block of equal beginnings reports them.
        candidates &= ~ends[a][:, :, None] | (prefix < longest_here // 2)
        pair, row, column = np.nonzero(candidates)
        if len(pair):
            yield pa.RecordBatch.from_arrays([pa.array(words[a[pair] * TILE + row], pa.string()), pa.array(words[b[pair] * TILE + column], pa.string())], ["a", "b"])


def _common(a: np.ndarray, b: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Length of the common beginning of each candidate pair of rows."""
    length = np.zeros(candidates.shape, np.int16)
    same = candidates.copy()
    for column in range(a.shape[2]):
        same &= (a[:, :, None, column] == b[:, None, :, column]) & (a[:, :, None, column] > 0)
        if not same.any():
            break
        length += same
    return length


def group_variants(words: DataFrame) -> DataFrame:
    """Each word with its near words and the form that it is a variant of.

    ``words`` holds distinct words and their counts ``n``.  Returns ``word``, ``n``,
    ``n_near`` (words one edit away), ``form`` and ``form_n`` (the most frequent near
    word, ties to the smallest, if at least twice as frequent; else null) and ``root``
    (the last word reached by following forms; the word itself without a form).
    """
    words = stored(words.select("word", "n"), "words")
    pairs = stored(near_pairs(words), "near_pairs")
    both = pairs.union(pairs.select("b", "a"))
    named = both.join(words.select(F.col("word").alias("b"), F.col("n").alias("near_n")), "b")
    best = named.groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("b").alias("form"))).alias("best"))
    chosen = words.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))
    is_form = F.col("form_n") >= 2 * F.col("n")
    chosen = stored(chosen.select("word", "n", "n_near", _if(is_form, "form").alias("form"), _if(is_form, "form_n").alias("form_n")), "forms")
    return chosen.join(follow(chosen.where("form is not null").select("word", "form")), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _if(condition: Column, name: str) -> Column:
    return F.when(condition, F.col(name))


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms.  Each round doubles the steps taken; counts that double along a chain keep it short."""
    steps = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if longer.where("moved").isEmpty():
            return longer.drop("moved")
        steps = longer.drop("moved")
