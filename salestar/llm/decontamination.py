"""Benchmark decontamination: find passages of test items in documents by Wu-Manber search over words.

A test string is a window of consecutive item words.  The search looks at the
last two words of the position where a window could end: a shift table says how
many words can be skipped because no window holds that pair nearer to its end,
and where the shift is zero, the bucket of windows that end in the pair is
compared with the text directly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lower-cased ASCII letters, digits and all non-ASCII bytes make words; other bytes separate them.
WORD_BYTES = bytes(ord(chr(b).lower()) if b < 0x80 and chr(b).isalnum() else b if b >= 0x80 else 0x20 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def windows_of(words: list[bytes], size: int) -> set[bytes]:
    """Each run of ``size`` words once; the whole item if it has fewer."""
    return {b" ".join(words[i : i + size]) for i in range(max(len(words) - size, 0) + 1)} if words else set()


class WordSearch:
    """Wu-Manber search for many word windows of one length."""

    def __init__(self, size: int, items: dict[bytes, list[str]]) -> None:
        self.size, self.block = size, min(2, size)
        self.furthest = size - self.block + 1
        self.shift: dict[bytes, int] = {}
        self.ending_in: dict[bytes, dict[bytes, list[str]]] = {}
        for window, owners in items.items():
            words = window.split()
            for end in range(self.block, size + 1):
                pair = b" ".join(words[end - self.block : end])
                self.shift[pair] = min(self.shift.get(pair, self.furthest), size - end)
            self.ending_in.setdefault(pair, {})[window] = owners

    def search(self, words: list[bytes]) -> Iterator[tuple[int, list[str]]]:
        """Start of each window found, with the items that it comes from."""
        shift, furthest, size, block, last = self.shift.get, self.furthest, self.size, self.block, len(words)
        end = size
        while end <= last:
            pair = words[end - 1] if block == 1 else words[end - 2] + b" " + words[end - 1]
            skip = shift(pair, furthest)
            if skip:
                end += skip
                continue
            owners = self.ending_in[pair].get(b" ".join(words[end - size : end]))
            if owners is not None:
                yield end - size, owners
            end += 1


def covered(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching spans joined, in order."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(joined[-1][1], end))
        else:
            joined.append((start, end))
    return joined


def item_windows(items: DataFrame, size: int, id_col: str, text_col: str) -> DataFrame:
    """Distinct (window, item id as text) of all items; an item without words has none."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                found = list(windows_of(words_of(text), size))
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array([item] * len(found), pa.string())], ["window", "item"])

    return items.select(F.col(id_col).cast("string"), F.col(text_col)).mapInArrow(cut, "window binary, item string").distinct()


def find_passages(
    docs: DataFrame, items: DataFrame, size: int = 10, id_col: str = "item_id", text_col: str = "text", max_windows: int = 200_000
) -> DataFrame:
    """Add to each document what it shares with the items.

    ``n_words``: words of the text; ``spans``: runs of words (start, end) inside
    any occurrence of an item's window of ``size`` words; ``items``: ids of the
    items that occur, as text, sorted.  An item with fewer words is one window.
    A null or wordless text has none of these; an item without an id marks words but
    is not listed.  Existing columns of these names are replaced.

    Windows are searched in blocks of about ``max_windows``, so that what a
    worker holds has a bound however many items there are; further blocks read
    the documents, annotated so far, from a checkpoint.
    """
    spark = docs.sparkSession
    windows = item_windows(items, size, id_col, text_col).checkpoint()
    blocks = max(1, -(-windows.count() // max_windows))
    found = docs.withColumns({"n_words": F.lit(0).cast("long"), "spans": F.expr("cast(array() as array<struct<start: int, end: int>>)"), "items": F.expr("cast(array() as array<string>)")})
    for block in range(blocks):
        by_size: dict[int, dict[bytes, list[str]]] = {}
        for window, item in windows.where(F.pmod(F.xxhash64("window", "item"), F.lit(blocks)) == block).collect():
            owners = by_size.setdefault(bytes(window).count(b" ") + 1, {}).setdefault(bytes(window), [])
            if item is not None:
                owners.append(item)
        found = _search_block(found.checkpoint() if block else found, spark.sparkContext.broadcast(by_size), text_col)
    return found


def _search_block(docs: DataFrame, windows, text_col: str) -> DataFrame:
    kind = "struct<n_words: long, spans: array<struct<start: int, end: int>>, items: array<string>>"
    arrow_kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("items", pa.list_(pa.string()))])

    @F.arrow_udf(kind)
    def searched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        searches = [WordSearch(size, items) for size, items in windows.value.items()]
        for batch in batches:
            rows = []
            for text in batch:
                words = words_of(text.as_py())
                hits = [(start, start + search.size, owners) for search in searches for start, owners in search.search(words)]
                spans = [{"start": start, "end": end} for start, end in covered((start, end) for start, end, _ in hits)]
                rows.append({"n_words": len(words), "spans": spans, "items": sorted({item for _, _, owners in hits for item in owners})})
            yield pa.array(rows, arrow_kind)

    # Earlier blocks' spans are joined again with this block's: both are few where a document has any.
    found = docs.withColumn("__found", searched(F.col(text_col)))
    spans = F.array_sort(F.concat("spans", "__found.spans"))
    joined = F.aggregate(
        spans,
        F.expr("cast(array() as array<struct<start: int, end: int>>)"),
        lambda done, span: F.when((F.size(done) > 0) & (span["start"] <= F.element_at(done, -1)["end"]),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["end"], span["end"]).alias("end")))),
        ).otherwise(F.concat(done, F.array(span))),
    )
    return found.withColumns({"n_words": F.col("__found.n_words"), "spans": F.when(F.size("spans") == 0, F.col("__found.spans")).otherwise(joined), "items": F.array_sort(F.array_union("items", "__found.items"))}).drop("__found")
