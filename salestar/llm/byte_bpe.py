"""Byte-level BPE: encode texts to token ids with a public rank file, and decode them.

The distinct pieces of many texts lie side by side in one linked list of tokens
and merge through one rank queue: a bucket per merge rank holds the positions of
the pairs that merge at that rank, and a two-level bitmap of the filled buckets
finds the next rank with two find-first-set steps.  All pairs of a bucket merge
at once, and entries whose pair has changed since they were queued are skipped.
A piece of a million letters costs no more per byte than a short word.

Ids travel packed: unsigned 32-bit little-endian integers, the form in which
training shards store them.
"""

from __future__ import annotations

import base64
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the vocabulary's authors cut text into pieces that merge separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Distinct chunks of text that a Python worker remembers before it starts anew.
REMEMBERED = 250_000
#: Texts that a task encodes or decodes at once.
SIDE_BY_SIDE = 500
#: An id that no vocabulary uses.
NO_TOKEN = (1 << 31) - 1
#: A text is cut into chunks before each space that stands alone between other characters; no piece crosses such a cut.
MARK = "\ue000"
OTHER_SPACE = re.compile(rf"\s\s|^ |{MARK}")


class RankQueue:
    """Positions waiting to merge, by merge rank, under a two-level bitmap of filled buckets."""

    def __init__(self) -> None:
        self.summary = 0
        self.words: dict[int, int] = {}
        self.buckets: dict[int, list[np.ndarray]] = {}

    def push(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        if not len(ranks):
            return
        order = np.argsort(ranks, kind="stable")
        positions, ranks = positions[order], ranks[order]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, start, end in zip(ranks[starts].tolist(), starts, [*starts[1:], len(ranks)], strict=True):
            bucket = self.buckets.get(rank)
            if bucket is None:
                bucket = self.buckets[rank] = []
                self.words[rank >> 8] = self.words.get(rank >> 8, 0) | 1 << (rank & 255)
                self.summary |= 1 << (rank >> 8)
            bucket.append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest filled rank and all positions queued for it."""
        word = (self.summary & -self.summary).bit_length() - 1
        bits = self.words[word]
        lowest = bits & -bits
        self.words[word] = bits ^ lowest
        if bits == lowest:
            self.summary ^= 1 << word
        rank = (word << 8) + lowest.bit_length() - 1
        bucket = self.buckets.pop(rank)
        return rank, bucket[0] if len(bucket) == 1 else np.concatenate(bucket)


class Merges:
    """Merge ranks by pair of token ids: every way to cut a token of the vocabulary into two tokens."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.keys = np.array(sorted(pairs), np.int64)
        self.values = np.array([pairs[key] for key in self.keys.tolist()], np.int64)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair; -1 where the pair makes no token."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.values[at], -1)

    def merge(self, pieces: list[bytes], one_by_one: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces, one after another, and the number of ids of each.

        Within a piece the pair of lowest rank merges first, leftmost first among
        equals.  Should a merge make a pair of still lower rank, that one would
        come before the rest of its bucket: such a piece is merged again ``one_by_one``.
        """
        lengths = np.array([len(piece) for piece in pieces], np.int64)
        first = np.cumsum(lengths) - lengths
        size = int(lengths.sum())
        # One spare place at the end stands for what follows a piece: no token pairs with it.
        token = np.append(self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)], NO_TOKEN)
        after, before = np.arange(1, size + 2), np.arange(-1, size)
        after[first + lengths - 1] = size
        before[first] = -1
        after[size] = size
        alive = np.ones(size + 1, bool)
        pair_rank = np.full(size + 1, -1, np.int64)
        queue, again = RankQueue(), [np.empty(0, np.int64)]

        def rank_pairs(starts: np.ndarray) -> np.ndarray:
            pair_rank[starts] = ranks = self.rank_of(token[starts], token[after[starts]])
            queue.push(starts[ranks >= 0], ranks[ranks >= 0])
            return ranks

        rank_pairs(np.arange(size))
        merging = np.zeros(size + 1, bool)
        while queue.summary:
            rank, start = queue.pop()
            start = start[pair_rank[start] == rank]  # others are stale: a side has merged since
            if not len(start):
                continue
            if one_by_one:
                start = np.sort(start)
                queue.push(start[1:], np.full(len(start) - 1, rank))
                start = start[:1]
            middle = after[start]
            merging[start] = True
            if merging[middle].any():  # pairs that share a token: every other one of each run merges
                merging[start] = False
                start = np.sort(start)
                place, shares = np.arange(len(start)), np.concatenate([[False], after[start[:-1]] == start[1:]])
                start = start[(place - np.maximum.accumulate(np.where(shares, 0, place))) % 2 == 0]
                middle = after[start]
                merging[start] = True
            end = after[middle]
            token[start], after[start], alive[middle], pair_rank[middle] = rank, end, False, -1
            before[end] = start
            left = before[start]
            left = left[left >= 0]
            touched = np.concatenate([start, left[~merging[left]]])
            merging[start] = False
            lower = rank_pairs(touched) < rank
            if lower.any():
                again.append(touched[lower & (pair_rank[touched] >= 0)])
        alive = alive[:size]
        counts = np.add.reduceat(alive, first, dtype=np.int64)
        ids = token[:size][alive]
        redo = np.unique(np.searchsorted(first, np.concatenate(again), "right") - 1)
        if len(redo) and not one_by_one:
            parts = np.split(ids, np.cumsum(counts)[:-1])
            for piece in redo.tolist():
                parts[piece] = self.merge([pieces[piece]], one_by_one=True)[0]
            ids, counts = np.concatenate(parts), np.array([len(part) for part in parts], np.int64)
        return ids, counts


class Encoder:
    """Encodes texts; remembers the ids of the chunks that it has met."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.merges = Merges(ranks)
        self.pieces = regex.compile(SPLIT_PATTERN).findall
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = defaultdict(count().__next__)
        self.ids, self.start, self.size = np.empty(0, "<u4"), np.empty(0, np.int64), np.empty(0, np.int64)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed token ids of each text."""
        if len(self.numbers) > REMEMBERED:
            self.forget()
        known = len(self.numbers)
        numbered = [np.fromiter(map(self.numbers.__getitem__, self.chunks(text)), np.int32) for text in texts]
        self._learn(list(islice(self.numbers, known, None)))
        packed = []
        for numbers in numbered:
            size = self.size[numbers]
            offset = self.start[numbers] - (np.cumsum(size) - size)
            packed.append(self.ids[np.repeat(offset, size) + np.arange(size.sum())].tobytes())
        return packed

    def chunks(self, text: str) -> list[str]:
        return self.pieces(text) if OTHER_SPACE.search(text) else text.replace(" ", MARK + " ").split(MARK)

    def _learn(self, chunks: list[str]) -> None:
        """Add the ids of new chunks; each distinct piece in them merges once."""
        order: dict[str, int] = defaultdict(count().__next__)
        cut = [[order[piece] for piece in self.pieces(chunk)] for chunk in chunks]
        if not order:
            pieces_ids, piece_size = np.empty(0, np.int64), np.empty(0, np.int64)
        else:
            pieces_ids, piece_size = self.merges.merge([piece.encode() for piece in order])
        piece_start = np.cumsum(piece_size) - piece_size
        flat = np.array([number for numbers in cut for number in numbers], np.int64)
        size = piece_size[flat]
        ids = pieces_ids[np.repeat(piece_start[flat] - (np.cumsum(size) - size), size) + np.arange(size.sum())]
        ends = np.cumsum(np.concatenate([[0], size]))[np.cumsum([0, *map(len, cut)])]
        self.start = np.concatenate([self.start, len(self.ids) + ends[:-1]])
        self.size = np.concatenate([self.size, np.diff(ends)])
        self.ids = np.concatenate([self.ids, ids.astype("<u4")])


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Ranks by token bytes, from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}


def read_rank_file(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode(docs: DataFrame, rank_path: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Add ``ids_col``: the packed token ids of the whole text, without special tokens.

    A null text counts as empty and gives empty ids.  Other columns stay as they
    are; an existing ``ids_col`` is replaced.  The rank file is read once, where
    the job starts, and travels to the workers as one broadcast of its fixed size.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_rank_file(rank_path))

    @F.arrow_udf("binary")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(parse_ranks(ranks.value))
        for batch in batches:
            for start in range(0, len(batch), SIDE_BY_SIDE):
                texts = batch.slice(start, SIDE_BY_SIDE).to_pylist()
                yield pa.array(encoder.encode([text or "" for text in texts]), pa.binary())

    return docs.withColumn(ids_col, encoded(F.col(text_col)))


def decode(docs: DataFrame, rank_path: str, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """Add ``bytes_col``: the bytes that the packed ids of ``ids_col`` stand for.

    Null ids give empty bytes; an id outside the vocabulary fails the job.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_rank_file(rank_path))

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = {rank: piece for piece, rank in parse_ranks(ranks.value).items()}.__getitem__
        for batch in batches:
            for start in range(0, len(batch), SIDE_BY_SIDE):
                packed = batch.slice(start, SIDE_BY_SIDE).to_pylist()
                yield pa.array([b"".join(map(token, np.frombuffer(ids or b"", "<u4").tolist())) for ids in packed], pa.binary())

    return docs.withColumn(bytes_col, decoded(F.col(ids_col)))
