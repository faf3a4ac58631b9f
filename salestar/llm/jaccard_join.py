"""Exact Jaccard join of documents on word shingles, as a join in metric space.

One minus the Jaccard similarity is a distance, so a document near another is
about as far from any third one.  The join works through pivots at two levels.

*Shingles as pivots.*  The sets nearest to a single shingle are those that hold it.
Two documents within the distance limit share shingles even among the first few
of either in any common order, so each document enters the regions of that first
part of its shingles only, rarest first.  A document too few of whose regions
hold anyone else has no partner and leaves.  Regions that share documents join up.

*Documents as pivots.*  In each joined region, documents with most company become
pivots and everyone's exact distance to them is measured.  A region of no more
documents than pivots is finished.  In a larger one, whatever lies in the lead
pivot's cell and further from its border than the distance limit cannot reach
anyone outside; the others recurse with new pivots, until all that remain are linked.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salestar.llm.components import connected_components

#: Similarity from which two documents are linked, in per cent.
LINKED = 75
#: Share of a document's shingles that choose its regions; must exceed 1 - LINKED / 100.
LEADING = 0.35
#: Counters that estimate how common a shingle is. They only order shingles; results don't depend on them.
COUNTERS = 1 << 20
#: Pivots in a region per round, and documents compared with them in one task.
PIVOTS, CHUNK = 256, 4096
#: Documents with possible partners that one task handles.
MEMBERS_IN_PART = 2_000
REMEMBERED = 1_000_000
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of five words; a shorter text is one shingle, an empty one none."""
    words = (text or "").encode().lower().split()
    if len(hashes) > REMEMBERED:
        hashes.clear()
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = len(MULTIPLIERS)
    if len(values) < size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=1)] if words else [], np.uint64)
    count = len(values) - size + 1
    mixed = sum(values[i : i + count] * factor for i, factor in enumerate(MULTIPLIERS))
    return np.unique(mixed ^ (mixed >> np.uint64(31)))


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTERS.bit_length() + 1)).astype(np.int64)


def _describe(docs: DataFrame) -> DataFrame:
    """Per document its set's size and key; besides, counts of shingles from every task."""

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts = WordHashes(), np.zeros(COUNTERS, np.int64)
        for batch in batches:
            sets = [shingle_set(text, hashes) for text in batch.column("text").to_pylist()]
            keys = [xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None for s in sets]
            first = {key: s for key, s in zip(keys, sets, strict=True) if key is not None}
            if first:
                counts += np.bincount(_bucket(np.concatenate(list(first.values()))), minlength=COUNTERS)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(keys, pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.nulls(len(sets), pa.int64()), pa.nulls(len(sets), pa.binary())], names
            )
        parts = np.split(counts, 64)
        yield pa.RecordBatch.from_arrays([pa.nulls(64, pa.int64()), pa.nulls(64, pa.int64()), pa.nulls(64, pa.int64()), pa.array(range(64), pa.int64()), pa.array([p.tobytes() for p in parts], pa.binary())], names)

    names = ["doc_id", "set_key", "n_shingles", "part", "counts"]
    return docs.mapInArrow(describe, "doc_id long, set_key long, n_shingles long, part long, counts binary")


def _commonness(described: DataFrame) -> np.ndarray:
    """How often shingles fall into each counter, summed over all tasks, part by part."""

    def total(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(np.frombuffer(part, np.int64) for batch in batches for part in batch.column("counts").to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int64()), pa.array([counts.tobytes()], pa.binary())], ["part", "counts"])

    parts = described.where("part is not null").select("part", "counts").groupBy("part").applyInArrow(total, "part long, counts binary").collect()
    counts = np.concatenate([np.frombuffer(row["counts"], np.int64) for row in sorted(parts)]) if parts else np.zeros(COUNTERS, np.int64)
    return np.minimum(counts, np.iinfo(np.uint32).max).astype(np.uint32)


def _leading(size):
    """How many shingles of a set of ``size`` (a number or an array of them) choose its regions."""
    # A partner lacks at most size * (100 - LINKED) / 100 of them.
    return np.minimum(np.maximum(np.asarray(size * LEADING).astype(int), size * (100 - LINKED) // 100) + 1, size)


def _least_shared(size: int) -> int:
    """How many leading shingles a set of ``size`` shares at least with those of any partner.

    Of two leading parts, the one that ends first in the common order lies within the
    reach of the other, so all of it that both sets hold is shared.
    """
    partner = np.arange(-(-size * LINKED // 100), size * 100 // LINKED + 1)
    both = -(-(size + partner) * LINKED // (100 + LINKED))
    return int(np.minimum(_leading(size) - (size - both), _leading(partner) - (partner - both)).min())


def _regions(docs: DataFrame, commonness: np.ndarray) -> DataFrame:
    """The leading shingles of each distinct set: ``shingle``, ``set_key``, ``least`` (how many must be shared)."""
    shared = docs.sparkSession.sparkContext.broadcast(commonness)

    def lead(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, least = WordHashes(), {}
        for batch in batches:
            seen, rows = set(), []
            for text in batch.column("text").to_pylist():
                shingles = shingle_set(text, hashes)
                key = xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)
                if not len(shingles) or key in seen:
                    continue
                seen.add(key)
                first = np.lexsort((shingles, shared.value[_bucket(shingles)]))[: _leading(len(shingles))]
                if len(shingles) not in least:
                    least[len(shingles)] = _least_shared(len(shingles))
                rows.append((shingles[first].view(np.int64), key, least[len(shingles)]))
                if sum(len(r[0]) for r in rows[-64:]) > 1 << 20 or len(rows) >= 2048:
                    yield _rows(rows)
                    rows = []
            if rows:
                yield _rows(rows)

    def _rows(rows: list[tuple[np.ndarray, int, int]]) -> pa.RecordBatch:
        sizes = [len(r[0]) for r in rows]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([r[0] for r in rows])), pa.array(np.repeat([r[1] for r in rows], sizes)), pa.array(np.repeat([r[2] for r in rows], sizes).astype(np.int32))],
            ["shingle", "set_key", "least"],
        )

    return docs.select("text").mapInArrow(lead, "shingle long, set_key long, least int")


def _with_company(rows: DataFrame) -> DataFrame:
    """Rows of shingles that several sets hold, with the smallest of those sets' keys."""
    same = Window.partitionBy("shingle")
    return rows.withColumns({"lowest": F.min("set_key").over(same), "highest": F.max("set_key").over(same)}).where("lowest < highest").drop("highest")


def _measure(members: DataFrame, pivots: DataFrame) -> DataFrame:
    """Compare each region's documents with its pivots: edges that join the linked ones, and distances to the lead pivot."""

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64()), "distance": pa.array([], pa.float64())})
        right = right.sort_by([("place", "ascending"), ("id", "ascending")])
        ids, pivot_ids = left.column("id").to_numpy(), right.column("id").to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in left.column("shingles").to_pylist()]
        pivot_sets = [np.frombuffer(s, np.uint64) for s in right.column("shingles").to_pylist()]
        edges = _links(ids, sets, pivot_ids, pivot_sets)
        return pa.table({"a": pa.array(edges[0], pa.int64()), "b": pa.array(edges[1], pa.int64()), "distance": pa.array(edges[2], pa.float64(), from_pandas=True)})

    keys = ["region", "chunk"]
    pivots = pivots.toDF(*pivots.columns)  # both sides come from one table; new columns tell them apart
    return members.groupBy(*keys).cogroup(pivots.groupBy(*keys)).applyInArrow(compare, "a long, b long, distance double")


def _links(ids: np.ndarray, sets: list[np.ndarray], pivot_ids: np.ndarray, pivot_sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pivot_sizes = np.array([len(s) for s in pivot_sets])
    posted, poster = np.concatenate(pivot_sets), np.repeat(np.arange(len(pivot_sets)), pivot_sizes)
    order = np.argsort(posted, kind="stable")
    posted, poster = posted[order], poster[order]
    a, b, distance, among = [], [], [], set()
    start = 0
    while start < len(sets):
        # As many documents at once as keep the matches below a few million.
        end, matches = start, 0
        spans = []
        while end < len(sets) and (end == start or matches < 4_000_000):
            low, high = np.searchsorted(posted, sets[end], "left"), np.searchsorted(posted, sets[end], "right")
            spans.append((low, high - low))
            matches += int((high - low).sum())
            end += 1
        low, count = np.concatenate([s[0] for s in spans]), np.concatenate([s[1] for s in spans])
        row = np.repeat(np.arange(end - start), [len(s[0]) for s in spans])
        at = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
        both = np.bincount(np.repeat(row, count) * len(pivot_sets) + poster[at], minlength=(end - start) * len(pivot_sets)).reshape(end - start, -1)
        sizes = np.array([len(s) for s in sets[start:end]])
        either = sizes[:, None] + pivot_sizes[None, :] - both
        linked = 100 * both >= LINKED * either
        first = np.where(linked.any(1), linked.argmax(1), -1)
        a.append(ids[start:end])
        b.append(np.where(first >= 0, pivot_ids[first], ids[start:end]))
        distance.append(1 - both[:, 0] / either[:, 0])
        row, pivot = np.nonzero(linked)
        among.update(np.unique(first[row] * len(pivot_sets) + pivot).tolist())
        start = end
    pairs = np.array(sorted(among), np.int64)
    a.append(pivot_ids[pairs // len(pivot_sets)])
    b.append(pivot_ids[pairs % len(pivot_sets)])
    distance.append(np.full(len(pairs), np.nan))
    return np.concatenate(a), np.concatenate(b), np.concatenate(distance)


def _sets(docs: DataFrame) -> DataFrame:
    @F.arrow_udf("binary")
    def shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = WordHashes()
        for batch in batches:
            yield pa.array([shingle_set(text, hashes).tobytes() for text in batch.to_pylist()], pa.binary())

    return docs.withColumn("shingles", shingles("text")).drop("text")


def similar_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    Documents whose shingle sets have a Jaccard similarity of 0.75 or more are
    linked; ``component_id`` is the smallest ``doc_id`` that links reach, the
    document's own included.  Texts without words have no shingles and no links.
    Shingles and sets are compared by 64-bit hashes.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    described = _describe(docs).checkpoint()
    sizes = described.where("part is null").select("doc_id", "set_key", "n_shingles")
    firsts = sizes.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("id"))

    company = _with_company(_regions(docs, _commonness(described))).checkpoint()
    enough = company.groupBy("set_key", "least").count().where(F.col("count") >= F.col("least"))
    kept = company.drop("lowest").join(enough.select("set_key", (F.col("count") / F.col("least")).alias("company")), "set_key")
    kept = _with_company(kept)
    named = firsts.join(kept.groupBy("set_key").agg(F.max("company").alias("company")), "set_key").checkpoint()
    pairs = kept.select(F.col("set_key").alias("a"), F.col("lowest").alias("b")).distinct()
    joined = connected_components(pairs).select(F.col("id").alias("set_key"), F.col("component").alias("region"))
    members = _sets(docs.join(named.join(joined, "set_key").select(F.col("id").alias("doc_id"), "region", "company"), "doc_id").withColumnRenamed("doc_id", "id"))
    parts = 1 + named.count() // MEMBERS_IN_PART
    links = _link_members(members.dropDuplicates(["id"]).coalesce(parts).checkpoint(), parts)
    groups = connected_components(links)
    found = sizes.join(firsts, "set_key", "left").join(groups, "id", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component", "id", "doc_id").alias("component_id"))


def _link_members(members: DataFrame, parts: int) -> DataFrame:
    """Edges that connect exactly the linked documents of each region (``id``, ``region``, ``company``, ``shingles``)."""
    region = Window.partitionBy("region")
    left = members.select("id", "region", "company", F.lit(False).alias("spent"), F.lit(True).alias("outside"))
    links = None
    while True:
        turn = region.orderBy("spent", F.desc("outside"), F.desc("company"), "id")
        left = left.withColumns({"place": F.row_number().over(turn), "chunks": F.ceil(F.count("*").over(region) / CHUNK).cast("int")}).coalesce(parts).checkpoint()
        pivots = left.where((F.col("place") <= PIVOTS) & ~F.col("spent"))
        here = members.drop("region", "company")
        measured = _measure(
            here.join(left.select("id", "region", F.pmod(F.xxhash64("id"), "chunks").cast("int").alias("chunk")), "id"),
            here.join(pivots.select("id", "region", "place", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk")), "id"),
        ).coalesce(parts).checkpoint()
        links = measured.select("a", "b") if links is None else links.union(measured.select("a", "b"))
        # Only regions with more documents than pivots can have anyone left to compare.
        large = left.withColumn("members", F.count("*").over(region)).where(F.col("members") > PIVOTS)
        if large.isEmpty():
            return links
        groups = connected_components(links.join(large.select(F.col("id").alias("a")), "a"))
        state = large.join(groups, "id", "left").join(measured.where("distance is not null").select(F.col("a").alias("id"), "distance"), "id")
        state = state.withColumn("component", F.coalesce("component", "id")).withColumn("spent", F.col("spent") | (F.col("place") <= PIVOTS))
        state = state.withColumn("size", F.count("*").over(Window.partitionBy("region", "component")))
        largest = F.max(F.struct("size", "component")).over(region)["component"]
        state = state.withColumn("outside", F.col("component") != largest)
        border = F.min(F.when(F.col("outside") & ~F.col("spent"), F.col("distance"))).over(region)
        # Nearer to the lead pivot than this, a document is out of reach of all that still need comparing.
        state = state.withColumn("border", border).where(F.col("outside") & ~F.col("spent") | (F.col("distance") >= F.col("border") - (1 - LINKED / 100) - 1e-9))
        left = state.select("id", "region", "company", "spent", "outside").coalesce(parts).checkpoint()
        if left.isEmpty():
            return links
