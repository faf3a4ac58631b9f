"""URL filter: host and path rules first, then a ratio of two character language models.

URLs that a rule decides teach two models, one of accepted and one of rejected
URLs.  Each predicts the next character from the longest context that it has
seen often enough to trust: the estimate of every order is smoothed towards the
next shorter one, down to single characters.  A URL without a rule is accepted if
its log-likelihood ratio per character reaches a threshold, calibrated so that
at most a given share of held-out accepted URLs would be lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Counters per order and kind, and the longest context in characters.
SLOTS = 1 << 18
ORDERS = 5
#: Weight of the shorter context's estimate, in observations.
SHORTER = 2.0
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host, its subdomains, and paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path; both empty where the URL is null or has no ``://``."""
    after = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(after, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(rules: Sequence[Rule], host: Column, path: Column, field: str) -> Column:
    """``field`` of the longest rule that fits; null if none does.  Earlier rules win ties."""
    found = F.lit(None).cast("string")
    for rule in sorted(reversed(rules), key=lambda r: len(r.text)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.lit(getattr(rule, field))).otherwise(found)
    return found


def context_slots(urls: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every character: its URL's number, and per order the counters of context and of context with character."""
    raw = [url.encode() for url in urls]
    lengths = np.array([len(r) for r in raw], np.int64)
    text = np.frombuffer(b"".join(raw), np.uint8).astype(np.uint64) + np.uint64(1)
    owner = np.repeat(np.arange(len(raw)), lengths)
    place = np.arange(len(text)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    contexts, wholes = np.empty((ORDERS, len(text)), np.int64), np.empty((ORDERS, len(text)), np.int64)
    key = np.zeros(len(text), np.uint64)
    for order in range(ORDERS):
        if order:
            earlier = np.zeros(len(text), np.uint64)  # 0 before the start
            earlier[order:] = text[:-order]
            earlier[place < order] = 0
            key = (key ^ earlier) * MULTIPLIER
            key ^= key >> np.uint64(29)
        contexts[order] = _slot(key * np.uint64(2))
        wholes[order] = _slot((key ^ (text << np.uint64(48))) * MULTIPLIER * np.uint64(2) + np.uint64(1))
    return owner, contexts, wholes


def _slot(key: np.ndarray) -> np.ndarray:
    key = (key + np.uint64(0x632BE59BD9B4E019)) * MULTIPLIER
    return ((key ^ (key >> np.uint64(32))) % np.uint64(SLOTS)).astype(np.int64)


def count_contexts(urls: DataFrame) -> np.ndarray:
    """Counts by [accepted, order, context or whole, slot] over all ``urls`` (url string, accepted boolean)."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            accepted = np.array(batch.column("accepted").to_pylist(), np.int64)
            owner, contexts, wholes = context_slots(batch.column("url").to_pylist())
            base = accepted[owner] * ORDERS
            keys = [((base + order) * 2 + kind) * SLOTS + slots[order] for order in range(ORDERS) for kind, slots in enumerate((contexts, wholes))]
            slot, n = np.unique(np.concatenate(keys), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(n)], ["slot", "n"])

    # At most 2 * ORDERS * 2 * SLOTS rows reach the driver, however many URLs there are.
    table = urls.select("url", "accepted").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(2 * ORDERS * 2 * SLOTS, np.float32)
    counts[table.column("slot").to_numpy()] = table.column("n").to_numpy()
    return counts.reshape(2, ORDERS, 2, SLOTS)


def ratio_per_character(urls: list[str], counts: np.ndarray) -> np.ndarray:
    """Mean log ratio of the accepted to the rejected model's probability; 0 for an empty URL."""
    owner, contexts, wholes = context_slots(urls)
    logs = []
    for model in counts:
        probability = np.full(len(owner), 1 / 256)
        for order in range(ORDERS):
            seen = model[order, 0][contexts[order]]
            probability = (np.minimum(model[order, 1][wholes[order]], seen) + SHORTER * probability) / (seen + SHORTER)
        logs.append(np.log(probability))
    total = np.bincount(owner, logs[1] - logs[0], minlength=len(urls))
    return total / np.maximum(np.bincount(owner, minlength=len(urls)), 1)


def score_urls(urls: DataFrame, counts: np.ndarray, url_col: str = "url") -> Column:
    shared = urls.sparkSession.sparkContext.broadcast(counts)

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(ratio_per_character([url.as_py() or "" for url in batch], shared.value), pa.float64())

    return scored(F.col(url_col))


def judge(pages: DataFrame, rules: Sequence[Rule], url_col: str = "url", lost_share: float = 0.01) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``log_ratio`` to each row.

    The rule's verdict holds where one fits.  Elsewhere the models decide from
    host and path; a fifth of the URLs with a rule, chosen by hash, is kept out of
    the counts to set the threshold, the ``lost_share`` quantile of the accepted
    ones, and never above 0.  Without accepted or without rejected examples the
    ratio is 0 and such rows are allowed.  Existing columns of these names are replaced.
    """
    host, path = url_parts(F.col(url_col))
    named = pages.withColumns({"host": host, "path": path})
    ruled = named.withColumns({field: matching_rule(rules, F.col("host"), F.col("path"), name) for field, name in (("rule", "text"), ("verdict", "verdict"))})
    examples = ruled.where("verdict is not null").select(F.concat("host", "path").alias("url"), (F.col("verdict") == "allow").alias("accepted")).withColumn("fold", F.pmod(F.xxhash64("url"), F.lit(5)))
    counts = count_contexts(examples.where("fold > 0"))
    threshold = 0.0
    if counts[0].any() and counts[1].any():
        accepted = examples.where("fold = 0 and accepted")
        at = accepted.select(F.percentile_approx(score_urls(accepted, counts), lost_share, 10_000)).first()[0]
        threshold = min(0.0, at) if at is not None else 0.0
    else:
        counts[:] = 0
    judged = ruled.withColumn("__text", F.concat("host", "path"))
    judged = judged.withColumn("log_ratio", score_urls(judged, counts, "__text")).drop("__text")
    return judged.withColumn("verdict", F.coalesce("verdict", F.when(F.col("log_ratio") >= threshold, "allow").otherwise("block")))
