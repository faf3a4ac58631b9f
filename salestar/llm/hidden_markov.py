"""Hidden Markov language model: learn latent states from a corpus, score whole texts exactly.

A text is a run of words and one end mark.  Each word belongs to a symbol: the most
frequent words have their own, all others share one with the words of like ending.
The states emit symbols, and a symbol gives a word with its share in the symbol's counts,
so the vocabulary can grow with the corpus while the states stay small:

    P(text) = P(symbols | states) * product of P(word | symbol)

Baum-Welch runs over all training texts: every task adds up the expected transitions and
emissions of its texts, and their sums make the next model.  Scoring is the forward
recursion, rescaled at each word, over the whole text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATES, ITERATIONS = 12, 8
#: Words with a symbol of their own, and symbols for the endings of the others.
OWN_SYMBOLS, ENDINGS = 4096, 1024
SYMBOLS = OWN_SYMBOLS + ENDINGS
#: Words whose counts travel to the workers; those of rarer words are joined.
CARRIED = 200_000
#: Training cuts texts into runs of this many words, so that many advance together. Their numbers fit a processor's cache.
RUN, RUNS = 128, 512
#: Steps after which probabilities are scaled back to a sum of one.
RESCALED = 8
ADDED = 0.1
END = b"\n"


def words_of(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), END]


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and its count ``c`` over all texts."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[bytes] = Counter()
            for text in batch.column("text").to_pylist():
                counts.update(words_of(text))
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "c"])

    return docs.select("text").mapInArrow(count, "word binary, c long").groupBy("word").agg(F.sum("c").alias("c"))


def _mark(docs: DataFrame, carried: dict[bytes, int], weights: np.ndarray) -> DataFrame:
    """Add ``m``: the text's symbols, sums over the carried words, and the other words one by one."""
    shared = docs.sparkSession.sparkContext.broadcast((carried, weights))
    kind = "struct<symbols: binary, n_tokens: long, n_known: long, logs: double, own_logs: double, weights: double, rare: array<binary>>"

    @F.arrow_udf(kind)
    def marked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        carried, weights = shared.value
        known = {word: i for i, word in enumerate(carried)}
        # The last place stands for words that are not carried.
        symbol = np.array([*(i if i < OWN_SYMBOLS else _ending(word) for i, word in enumerate(carried)), 0], np.int16)
        log = np.append(np.log10(np.fromiter(carried.values(), float, len(carried)) + ADDED), 0.0)
        for batch in batches:
            columns: list[list] = [[] for _ in range(7)]
            for text in batch:
                words = words_of(text.as_py())
                found = np.fromiter(map(known.get, words, repeat(len(carried))), np.int64, len(words))
                symbols, logs, absent = symbol[found], log[found], np.flatnonzero(found == len(carried))
                rare = [words[i] for i in absent.tolist()]
                symbols[absent] = [_ending(word) for word in rare]
                for column, value in zip(columns, (symbols.tobytes(), len(words), len(words) - len(rare), logs.sum(), logs[symbols < OWN_SYMBOLS].sum(), weights[symbols].sum(), rare), strict=True):
                    column.append(value)
            kinds = [pa.binary(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64(), pa.list_(pa.binary())]
            yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["symbols", "n_tokens", "n_known", "logs", "own_logs", "weights", "rare"])

    return docs.withColumn("m", marked("text"))


def _ending(word: bytes) -> int:
    return OWN_SYMBOLS + crc32(word[-2:]) % ENDINGS


class States:
    """Start, transition and emission probabilities of the latent states."""

    def __init__(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> None:
        self.start, self.move, self.emit = start, move, emit

    @classmethod
    def first(cls, frequency: np.ndarray) -> States:
        """States that lean to different symbols at random and mostly stay as they are."""
        lean = np.random.default_rng(7).gamma(2.0, 0.5, (STATES, SYMBOLS))
        emit = (frequency + 1e-9) * lean
        move = np.full((STATES, STATES), 0.1 / (STATES - 1))
        np.fill_diagonal(move, 0.9)
        return cls(np.full(STATES, 1 / STATES), move, emit / emit.sum(1, keepdims=True))

    @classmethod
    def learned(cls, counts: np.ndarray, frequency: np.ndarray) -> States:
        """From expected counts; a few observations of the overall frequencies smooth the emissions."""
        start, move, emit = np.split(counts, [STATES, STATES + STATES**2])
        move = move.reshape(STATES, STATES) + 0.1
        emit = emit.reshape(STATES, SYMBOLS) + 20.0 * (frequency + 1e-9)
        return cls((start + 0.1) / (start + 0.1).sum(), move / move.sum(1, keepdims=True), emit / emit.sum(1, keepdims=True))

    def expected(self, texts: list[np.ndarray]) -> np.ndarray:
        """Expected starts, transitions and emissions over runs of the texts' symbols (forward-backward)."""
        total = np.zeros(STATES + STATES**2 + STATES * SYMBOLS)
        runs = sorted((text[i : i + RUN] for text in texts for i in range(0, len(text), RUN)), key=len, reverse=True)
        # Relative to a symbol's mean over the states, so that few steps need rescaling; the last column stands for places after a run's end.
        emit = np.column_stack([self.emit / self.emit.mean(0), np.ones(STATES)])
        for block in range(0, len(runs), RUNS):
            part = runs[block : block + RUNS]
            sizes = np.array([len(run) for run in part])
            steps = int(sizes[0])
            symbols = np.full((len(part), steps), SYMBOLS, np.int64)
            symbols[np.arange(steps) < sizes[:, None]] = np.concatenate(part)
            symbols = np.ascontiguousarray(symbols.T)
            seen = np.take(emit, symbols, axis=1)
            forward = np.empty_like(seen)
            state = np.repeat(self.start[:, None], len(part), 1)
            for t in range(steps):
                state = (state if t == 0 else self.move.T @ state) * seen[:, t]
                if t % RESCALED == 0:
                    state /= state.sum(0)
                forward[:, t] = state
            ahead, moves = np.ones((STATES, len(part))), np.zeros((STATES, STATES))
            for t in range(steps - 1, -1, -1):
                if t % RESCALED == 0:
                    ahead /= ahead.sum(0)
                gamma = forward[:, t] * ahead
                gamma /= gamma.sum(0)
                forward[:, t] = gamma
                if t:
                    # forward[:, t - 1] is still the filtered state here.
                    arriving = seen[:, t] * ahead
                    ahead = self.move @ arriving
                    going = int(np.searchsorted(-sizes, -t, "left"))
                    before = forward[:, t - 1, :going]
                    arriving = arriving[:, :going] / (before * ahead[:, :going]).sum(0)
                    moves += self.move * (before @ arriving.T)
            flat = symbols.reshape(-1)
            total[:STATES] += forward[:, 0].sum(1)
            total[STATES : STATES + STATES**2] += moves.reshape(-1)
            for k in range(STATES):
                at = STATES + STATES**2 + k * SYMBOLS
                total[at : at + SYMBOLS] += np.bincount(flat, forward[k].reshape(-1), SYMBOLS + 1)[:SYMBOLS]
        return total

    def log10_likelihood(self, texts: list[np.ndarray]) -> np.ndarray:
        """Exact log10 probability of each whole text's symbols; texts advance together, longest first."""
        order = np.argsort([-len(text) for text in texts], kind="stable")
        sizes = np.array([len(texts[i]) for i in order])
        flat, first = np.concatenate([texts[i] for i in order]).astype(np.int64), np.cumsum(sizes) - sizes
        emit, result = self.emit.T.copy(), np.zeros(len(texts))
        state, going = np.broadcast_to(self.start, (len(texts), STATES)), len(texts)
        for t in range(int(sizes[0])):
            going = int(np.searchsorted(-sizes, -t, "left")) if t >= sizes[going - 1] else going
            state = (state[:going] if t == 0 else state[:going] @ self.move) * emit[flat[first[:going] + t]]
            scale = state.sum(1)
            result[:going] += np.log10(scale)
            state = state / scale[:, None]
        back = np.empty(len(texts))
        back[order] = result
        return back


def _summed_counts(training: DataFrame, states: States) -> np.ndarray:
    """Expected counts over all training texts: a few pieces of fixed size, added up by Spark."""
    shared = training.sparkSession.sparkContext.broadcast((states.start, states.move, states.emit))

    def expect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states, total = States(*shared.value), None
        for batch in batches:
            texts = [np.frombuffer(symbols, np.int16) for symbols in batch.column("symbols").to_pylist()]
            counts = states.expected(texts)
            total = counts if total is None else total + counts
        if total is not None:
            parts = [part.tobytes() for part in np.array_split(total, 16)]
            yield pa.RecordBatch.from_arrays([pa.array(range(16), pa.int64()), pa.array(parts, pa.binary())], ["part", "counts"])

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(part, np.float64) for batch in batches for part in batch.column("counts").to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int64()), pa.array([total.tobytes()], pa.binary())], ["part", "counts"])

    kind = "part long, counts binary"
    rows = training.select("symbols").mapInArrow(expect, kind).groupBy("part").applyInArrow(add, kind).collect()
    return np.concatenate([np.frombuffer(row["counts"], np.float64) for row in sorted(rows)]) if rows else np.zeros(STATES + STATES**2 + STATES * SYMBOLS)


def score_texts(docs: DataFrame) -> DataFrame:
    """Add scores to ``docs``, which has ``text`` and ``training`` (whether to learn from the row).

    ``n_tokens``: words and the end; ``n_known``: those that training texts hold;
    ``train_tokens``: all training tokens; ``base_score``: log10 probability under word
    frequencies alone, 0.1 added to each count; ``score``: log10 probability
    under the hidden Markov model.  A null text is one end mark.  Without training rows
    nothing is known and both scores rest on the added counts.
    """
    docs = docs.withColumn("training", F.coalesce("training", F.lit(False)))
    counts = count_words(docs.where("training")).checkpoint()
    n, v = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("c"), "word").limit(CARRIED)
    carried = {bytes(row["word"]): row["c"] for row in top.toLocalIterator()}
    # How much of its ending's counts a word without own symbol takes.
    own = docs.sparkSession.createDataFrame([(bytearray(word),) for word in list(carried)[:OWN_SYMBOLS]], "word binary")
    shared = counts.join(F.broadcast(own), "word", "left_anti")
    endings = shared.groupBy((F.crc32(F.expr("substring(word, -2, 2)")) % ENDINGS).alias("ending")).agg(F.sum("c").alias("c"), F.count("*").alias("v")).collect()
    frequency, weights = np.zeros(SYMBOLS), np.full(SYMBOLS, np.log10(ADDED))
    frequency[: min(len(carried), OWN_SYMBOLS)] = list(carried.values())[:OWN_SYMBOLS]
    weights[:OWN_SYMBOLS] = 0
    for row in endings:
        frequency[OWN_SYMBOLS + row["ending"]] = row["c"]
        weights[OWN_SYMBOLS + row["ending"]] = np.log10(row["c"] + ADDED * (row["v"] + 1))
    frequency = frequency / max(n, 1) if n else np.full(SYMBOLS, 1 / SYMBOLS)

    marked = _mark(docs, carried, weights).drop("text").select("*", "m.*").drop("m").withColumn("row", F.monotonically_increasing_id()).checkpoint()
    training, states = marked.where("training"), States.first(frequency)
    for _ in range(ITERATIONS if n else 0):
        states = States.learned(_summed_counts(training, states), frequency)

    rare = marked.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row").agg(F.sum(F.log10(F.coalesce("c", F.lit(0)) + ADDED)).alias("rare_logs"), F.count("c").alias("rare_known"))
    model = docs.sparkSession.sparkContext.broadcast((states.start, states.move, states.emit))

    @F.arrow_udf("double")
    def likelihood(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        states = States(*model.value)
        for batch in batches:
            texts = [np.frombuffer(symbols, np.int16) for symbols in batch.to_pylist()]
            yield pa.array(states.log10_likelihood(texts) if texts else [], pa.float64())

    rare_logs = F.coalesce("rare_logs", F.lit(0.0))
    found = marked.join(rare, "row", "left").withColumn("path", likelihood("symbols"))
    return found.withColumns(
        {
            "n_known": F.col("n_known") + F.coalesce("rare_known", F.lit(0)), "train_tokens": F.lit(n).cast("long"),
            "base_score": F.col("logs") + rare_logs - F.col("n_tokens") * F.log10(F.lit(n + ADDED * (v + 1))),
            "score": F.col("path") + F.col("logs") - F.col("own_logs") + rare_logs - F.col("weights"),
        }
    ).drop("row", "symbols", "logs", "own_logs", "weights", "rare", "rare_logs", "rare_known", "path")
