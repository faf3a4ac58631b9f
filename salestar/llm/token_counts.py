"""Token counts of whole texts for a SentencePiece model, without making their token ids.

No token of a vocabulary joins characters that never stand side by side in one of
its pieces.  Texts are cut there into pre-tokens, the model counts the tokens of each
distinct pre-token once, and a document's count is the sum over its pre-tokens,
each times its frequency.

Common pre-tokens join inside the workers: those that occur at least once in every
``1 / COMMON_CHARS`` of all characters together hold at most ``COMMON_CHARS``
characters, however large the corpus, so their table is safe to broadcast.  Each of
the others is too rare to make a hot key, and joins through a shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import filterfalse, repeat
from operator import mul

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salestar.llm.storage import stored

#: Bound on the characters of all pre-tokens that are broadcast.
COMMON_CHARS = 4_000_000
#: Distinct pre-tokens that a worker counts before it passes them on.
HELD = 500_000
#: How SentencePiece writes a space.
SPACE = "▁"


class PreTokens:
    """Cuts texts where no token can reach across, and counts the tokens of the parts."""

    def __init__(self, model: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.model.vocab_size())
        if not any(map(self.model.is_byte, ids)):
            raise ValueError("the model has no byte tokens: it joins unknown characters across cuts, so parts cannot be counted alone")
        pieces = [self.model.id_to_piece(i) for i in ids if not (self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i))]
        groups = character_groups(pieces)
        joined = "".join(groups)
        runs = [f"[{re.escape(group)}]+" for group in groups]
        self.cut = re.compile(f"{SPACE}*(?:{'|'.join([*runs, f'[^{re.escape(joined + SPACE)}]'])})|{SPACE}+", re.DOTALL).findall
        # A character of its own in front keeps the model from adding a space to a part.
        self.guard = next(c for c in map(chr, range(0x4E00, 0x9FFF)) if c not in joined and self.model.normalize(c).strip(SPACE) == c)
        self.guard_tokens = len(self.model.encode(self.guard))

    def frequencies(self, text: str) -> Counter[str]:
        """How often each pre-token occurs in the text as the model sees it."""
        return Counter(self.cut(self.model.normalize(text)))

    def count(self, pre_tokens: Iterable[str]) -> list[int]:
        """Number of tokens of each pre-token."""
        return [len(ids) - self.guard_tokens for ids in self.model.encode([self.guard + part for part in pre_tokens], num_threads=1)]


def character_groups(pieces: list[str]) -> list[str]:
    """Characters that pieces join, in groups that no piece mixes; a space at the start of a piece joins nothing."""
    group: dict[str, set[str]] = {}
    for piece in pieces:
        letters = piece.lstrip(SPACE)
        if SPACE in letters:
            raise ValueError(f"the piece {piece!r} reaches across a space")
        if len(piece) > 1 and letters and not group.get(letters[0], set()).issuperset(letters):
            merged = set(letters).union(*(group.get(c, ()) for c in letters))
            group.update(dict.fromkeys(merged, merged))
    return ["".join(sorted(g)) for g in {id(g): g for g in group.values()}.values()]


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens`` of the whole text, one row for each row of ``docs``.

    No begin, end or other special tokens are added, and their strings inside a text
    are ordinary text.  A null text counts as empty: no bytes, no tokens.  Rows with
    a null or repeated id are counted one by one; other columns are not looked at.
    The model needs byte tokens, as most public vocabularies have them.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(read_model(model_path))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter, held = PreTokens(model.value), Counter()
        for batch in batches:
            for text in batch.column(0):
                held.update(cutter.cut(cutter.model.normalize(text.as_py())))
                if len(held) > HELD:
                    yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["part", "n"])
                    held = Counter()
        yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["part", "n"])

    @F.arrow_udf("long")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cutter = PreTokens(model.value)
        for batch in batches:
            yield pa.array(cutter.count(batch.to_pylist()), pa.int64())

    parts = texts.select("text").mapInArrow(tally, "part string, n long").groupBy("part").agg(F.sum("n").alias("n"))
    parts = stored(parts.select("part", "n", tokens("part").alias("tokens")), "pre_tokens")
    corpus_chars = parts.agg(F.sum(F.col("n") * F.char_length("part"))).first()[0] or 0
    is_common = F.col("n") >= corpus_chars / COMMON_CHARS
    common = spark.sparkContext.broadcast({row["part"]: row["tokens"] for row in parts.where(is_common).select("part", "tokens").toLocalIterator()})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter, known = PreTokens(model.value), common.value
        for batch in batches:
            sums, rare_parts, rare_times = [], [], []
            for text in batch.column("text"):
                times = cutter.frequencies(text.as_py())
                sums.append(sum(map(mul, map(known.get, times, repeat(0)), times.values())))
                rare = list(filterfalse(known.__contains__, times))
                rare_parts.append(rare)
                rare_times.append([times[part] for part in rare])
            kept = [batch.column(name) for name in ("row", "id", "n_bytes")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sums, pa.int64()), pa.array(rare_parts, pa.list_(pa.string())), pa.array(rare_times, pa.list_(pa.int64()))], names)

    # A stored row keeps its number, whatever becomes of the executor that gave it.
    numbered = texts.select(F.monotonically_increasing_id().alias("row"), "id", F.octet_length("text").cast("long").alias("n_bytes"), "text")
    schema = T.StructType([*numbered.schema.fields[:3], T.StructField("n_tokens", T.LongType())])
    schema = schema.add("parts", T.ArrayType(T.StringType())).add("times", T.ArrayType(T.LongType()))
    names = schema.names
    counted = stored(numbered.mapInArrow(add_up, schema), "token_sums")
    rare = counted.select("row", F.explode(F.arrays_zip("parts", "times")).alias("use")).select("row", F.col("use.parts").alias("part"), F.col("use.times").alias("times"))
    rest = rare.join(parts.where(~is_common).select("part", "tokens"), "part").groupBy("row").agg(F.sum(F.col("times") * F.col("tokens")).alias("rest"))
    n_tokens = F.col("n_tokens") + F.coalesce("rest", F.lit(0))
    return counted.drop("parts", "times").join(rest, "row", "left").select(F.col("id").alias(id_col), "n_bytes", n_tokens.alias("n_tokens"))
