"""Fuzzy line deduplication: of lines that repeat across a corpus, nearly or exactly, one stays.

A line's distinct normalised words are dealt into classes by hash, and each class is one block of
the line's SimHash: 64 bits, each set if more than half of the class's words have it.  (Were
repeats counted, the commonest words would decide most blocks.)  A replaced word touches at most two blocks, so lines that differ in few words still
agree in others.  Lines that share a block (short lines: two) are compared by edit
distance, and each connected group of like lines keeps its first.  The first line of a
block stands for those that resemble it; all others are compared with each line there that no
other block has connected with them.

The hashes come from Arrow batches: built-in functions took about three times as long for them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salestar.llm.components import connected_components
from salestar.llm.storage import stored

#: Shorter lines are left alone: they repeat without being copies. Any five words are as long.
LEAST_CHARS = 9
#: Edits allowed per character of the longer line.
EDITS = 0.1
#: Lines of fewer words have four blocks and meet by any two of them.
SHORT = 20
#: Longer lines come in bands, each reaching to this multiple of its least number of words.
BAND = 1.5
#: A block of a longer line needs so many words; fewer are shared by lines that have nothing else in common.
BLOCK_WORDS = 3
#: Characters hashed at a time.
CHARS = 250_000
#: Texts that a task splits into lines at a time.
TEXTS = 500
#: Pairs of lines that one task compares.
PAIRS_IN_PART = 2_000
#: Bytes of a column of distances that are worked out at once, for as many pairs as fit.
SIDE_BY_SIDE = 4_000
SPACE, NEWLINE = 32, 10
#: Scripts that put no spaces between words (Thai, Lao, Burmese, Khmer, Japanese, Chinese); each of their letters counts as a word.
UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF))


def letter_table() -> np.ndarray:
    """What each character up to U+FFFF becomes: small letters and digits stay, all others but line ends turn into spaces."""
    table = np.array([ord(chr(i).lower()[0]) if chr(i).isalnum() else SPACE for i in range(0x10000)], np.uint32)
    table[NEWLINE] = NEWLINE
    return table


def normalised(text: str | None, table: np.ndarray) -> np.ndarray:
    """The characters of a text as ``table`` gives them, with single spaces between words and none around lines.

    Of the characters past U+FFFF, Chinese ones are letters.
    """
    chars = np.frombuffer((text or "").encode("utf-32-le"), np.uint32)
    chars = np.where(chars < 0x10000, table[np.minimum(chars, 0xFFFF)], np.where((chars >= 0x20000) & (chars < 0x40000), chars, SPACE))
    # A space stays where a letter precedes it, and goes again where a line end follows.
    chars = chars[(chars != SPACE) | (np.concatenate([[NEWLINE], chars[:-1]]) > SPACE)]
    return chars[(chars != SPACE) | (np.concatenate([chars[1:], [NEWLINE]]) > SPACE)]


def lines_of(chars: np.ndarray) -> list[str]:
    return chars.astype("<u4").tobytes().decode("utf-32-le").split("\n")


def word_hashes(chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of normalised ``chars``, and where it starts."""
    letter = chars > SPACE
    alone = np.zeros(len(chars), bool)
    if len(chars) and chars.max() >= UNSPACED[0][0]:
        for low, high in UNSPACED:
            alone |= (chars >= low) & (chars <= high)
    starts = letter.copy()
    starts[1:] &= ~letter[:-1] | alone[1:] | alone[:-1]
    starts = np.flatnonzero(starts)
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    # Each character counts by its place in its word.
    place = np.arange(len(chars)) - np.repeat(starts, np.diff(starts, append=len(chars)))
    spread = _mixed(chars.astype(np.uint64) + (place.astype(np.uint64) << np.uint64(21))) * letter
    return _mixed(np.add.reduceat(spread, starts)), starts


def distinct_words(hashes: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each hash once per line, ordered by line."""
    order = np.lexsort((hashes, lines))
    hashes, lines = hashes[order], lines[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (lines[1:] != lines[:-1])
    return hashes[new], lines[new]


def sketches(chars: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Two longs for each line, which ends at a line end: the parities of its pairs of neighbouring characters, by hash.

    One edit removes and adds at most two pairs each, so it changes at most four of the 128 bits.
    """
    pair = _mixed(chars.astype(np.uint64) + (np.append(chars[1:], NEWLINE).astype(np.uint64) << np.uint64(21))) >> np.uint64(57)
    inside = (chars != NEWLINE) & (np.append(chars[1:], NEWLINE) != NEWLINE)
    bit, starts = np.uint64(1) << (pair & np.uint64(63)), np.append(0, ends[:-1] + 1)
    return [np.bitwise_xor.reduceat(bit * (inside & (pair >> np.uint64(6) == half)), starts).view(np.int64) for half in (0, 1)]


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    numbers = (numbers ^ (numbers >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return (numbers ^ (numbers >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def simhashes(hashes: np.ndarray, block: np.ndarray, n_blocks: int) -> np.ndarray:
    """The SimHash of each block's word hashes; 0 for a block without words."""
    order = np.argsort(block, kind="stable")
    sizes = np.bincount(block, minlength=n_blocks)
    held = np.flatnonzero(sizes)
    starts, hashes = (np.cumsum(sizes) - sizes)[held], hashes[order]
    found = np.zeros(n_blocks, np.uint64)
    for bit in range(16):
        # One sum counts the votes for four bits, each in 16 binary digits of its own.
        votes = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(0x0001000100010001), starts)
        for lane in range(0, 64, 16):
            most = 2 * ((votes >> np.uint64(lane)) & np.uint64(0xFFFF)).astype(np.int64) > sizes[held]
            found[held] |= most.astype(np.uint64) << np.uint64(lane + bit)
    return found


def _band(sizes: np.ndarray) -> np.ndarray:
    """-1 for short lines, and the number of the band for others."""
    return np.where(sizes < SHORT, -1, np.floor(np.log(np.maximum(sizes, SHORT) / SHORT) / np.log(BAND))).astype(np.int64)


def parts_of(hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys by which lines meet others, and the line of each; ``sizes`` deals the distinct word ``hashes`` to lines."""
    own, below = _band(sizes), _band(sizes - np.maximum(sizes // 10, 1))
    keys, owners = [], []
    # Lines that a tenth fewer words would move to the band below also meet the lines there.
    for band, chosen in ((own, sizes > 0), (below, (sizes > 0) & (below < own))):
        lines = np.flatnonzero(chosen)
        if not len(lines):
            continue
        words, band = hashes[np.repeat(chosen, sizes)], band[lines]
        classes = np.where(band < 0, 4, 4 + SHORT * BAND ** (band + 0.5) / 12).astype(np.int64)
        first = np.cumsum(classes) - classes
        line = np.repeat(np.arange(len(lines)), sizes[lines])
        block = first[line] + ((words >> np.uint64(32)) % classes[line].astype(np.uint64)).astype(np.int64)
        found = simhashes(words, block, int(classes.sum()))
        place = np.arange(len(found)) - np.repeat(first, classes)
        marked = _mixed(found + _mixed((place + 1000 * np.repeat(band + 2, classes)).astype(np.uint64)))
        single = np.repeat(band >= 0, classes) & (np.bincount(block, minlength=len(found)) >= BLOCK_WORDS)
        keys.append(marked[single])
        owners.append(np.repeat(lines, classes)[single])
        short = first[band < 0]
        for i in range(4):
            for j in range(i):
                some = (found[short + i] != 0) | (found[short + j] != 0)
                keys.append(_mixed(marked[short + i] + np.uint64(3) * marked[short + j])[some])
                owners.append(lines[band < 0][some])
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    keys, owners = np.concatenate(keys), np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return keys[order], owners[order]


def line_hashes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line_no``, ``line_key``, ``n_chars``, ``parts`` and a sketch (``even``, ``odd``) of every line that is long enough."""

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = letter_table()

        def finished(ids: pa.Array, texts: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
            chars = np.concatenate([part for _, text in texts for part in (text, [NEWLINE])]).astype(np.uint32)
            lines = lines_of(chars[:-1])
            ends = np.flatnonzero(chars == NEWLINE)
            n_chars = np.diff(ends, prepend=-1) - 1
            counts = np.array([np.count_nonzero(text == NEWLINE) + 1 for _, text in texts])
            doc = np.repeat([doc for doc, _ in texts], counts)
            line_no = np.arange(len(lines)) - np.repeat(np.cumsum(counts) - counts, counts)
            hashes, starts = word_hashes(chars)
            hashes, of_line = distinct_words(hashes, np.searchsorted(ends, starts))
            enough = n_chars >= LEAST_CHARS
            parts, owners = parts_of(hashes[enough[of_line]], np.bincount(of_line, minlength=len(lines))[enough])
            bounds = np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=int(enough.sum())))]).astype(np.int32)
            keys = np.array([xxhash.xxh64_intdigest(lines[i], 42) for i in np.flatnonzero(enough)], np.uint64).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(parts.view(np.int64)))
            return pa.RecordBatch.from_arrays([ids.take(pa.array(doc[enough])), pa.array(line_no[enough].astype(np.int32)), pa.array(keys), pa.array(n_chars[enough].astype(np.int32)), lists, *(pa.array(s[enough]) for s in sketches(chars, ends))], ["doc_id", "line_no", "line_key", "n_chars", "parts", "even", "odd"])

        for batch in batches:
            texts, size = [], 0
            for doc, text in enumerate(batch.column("text")):
                texts.append((doc, normalised(text.as_py(), table)))
                size += len(texts[-1][1])
                if size >= CHARS:
                    yield finished(batch.column("doc_id"), texts)
                    texts, size = [], 0
            if texts:
                yield finished(batch.column("doc_id"), texts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(hashed, f"doc_id {kind}, line_no int, line_key long, n_chars int, parts array<long>, even long, odd long")


def lines_that_meet(lines: DataFrame) -> DataFrame:
    """``part``, ``line_key`` and ``leader`` (the smallest key there) for parts that different lines share."""
    held = lines.select("line_key", F.explode("parts").alias("part"))
    shared = held.groupBy("part").agg(F.min("line_key").alias("leader"), F.max("line_key").alias("highest")).where("leader < highest").drop("highest")
    return held.join(shared, "part")


def near_length(a: str, b: str) -> Column:
    return F.abs(F.col(a) - F.col(b)) <= F.floor(F.greatest(a, b) * EDITS)


def near_sketch(a: str, b: str) -> Column:
    """Whether two lines, whose columns start with ``a`` and ``b``, can be within the allowed edits by their sketches."""
    differ = F.bit_count(F.col(a + "even").bitwiseXOR(F.col(b + "even"))) + F.bit_count(F.col(a + "odd").bitwiseXOR(F.col(b + "odd")))
    return differ <= 4 * F.floor(F.greatest(a + "chars", b + "chars") * EDITS)


def within_edits(a: str, b: str, most: int) -> bool:
    """Whether at most ``most`` inserted, deleted or replaced characters turn ``a`` into ``b``."""
    return pairs_within_edits([(a, b, most)])[0]


def pairs_within_edits(pairs: list[tuple[str, str, int]]) -> list[bool]:
    """For each ``a``, ``b`` and ``most``, whether at most so many edited characters turn ``a`` into ``b``."""
    found, unsure = [False] * len(pairs), []
    for i, (a, b, most) in enumerate(pairs):
        if abs(len(a) - len(b)) > most:
            continue
        start = _common(a, b)
        a, b = a[start:], b[start:]
        end = _common(a[::-1], b[::-1])
        a, b = a[: len(a) - end], b[: len(b) - end]
        if max(len(a), len(b)) <= most:
            found[i] = True
        elif a and b:
            unsure.append((i, a, b, most))
    # Pairs of like length share their steps.
    unsure.sort(key=lambda pair: len(pair[2]), reverse=True)
    while unsure:
        together = max(1, 8 * SIDE_BY_SIDE // len(unsure[0][2]))
        for (i, _, _, most), edits in zip(unsure[:together], _edits([(a, b) for _, a, b, _ in unsure[:together]]), strict=True):
            found[i] = edits <= most
        unsure = unsure[together:]
    return found


def _edits(pairs: list[tuple[str, str]]) -> list[int]:
    """The edit distance of each pair of texts, none of them empty.

    The columns of a pair's table of distances are kept as bits, which say where a cell is one more
    (``up``) or one less (``down``) than the cell above it, so a whole column takes a few operations.
    The bits of all pairs lie side by side in one number; a spare bit after each catches what overflows.
    """
    width = max(len(a) for a, _ in pairs) // 8 + 1
    first = int.from_bytes((b"\1" + bytes(width - 1)) * len(pairs), "little")
    full = int.from_bytes((b"\xff" * (width - 1) + b"\x7f") * len(pairs), "little")
    up, down, edits, ends = full, 0, [0] * len(pairs), defaultdict(list)
    for i, (_, b) in enumerate(pairs):
        ends[len(b)].append(i)
    for column, places in enumerate(zip_longest(*(_places(a, b, width) for a, b in pairs), fillvalue=bytes(width)), 1):
        same = int.from_bytes(b"".join(places), "little")
        level = ((((same & up) + up) ^ up) | same | down) & full
        right = ((down | (full ^ (level | up))) << 1) | first
        up, down = (((level & up) << 1) | (full & ~(level | right))) & full, level & right
        if column in ends:
            more, less = (bits.to_bytes(width * len(pairs), "little") for bits in (up, down))
            for i in ends[column]:
                rows, own = (1 << len(pairs[i][0])) - 1, slice(i * width, (i + 1) * width)
                edits[i] = column + (int.from_bytes(more[own], "little") & rows).bit_count() - (int.from_bytes(less[own], "little") & rows).bit_count()
    return edits


def _places(a: str, b: str, width: int) -> list[bytes]:
    """For each character of ``b``, the bits of its places in ``a``, in ``width`` bytes."""
    letters = np.frombuffer(a.encode("utf-32-le"), np.uint32)
    places = dict.fromkeys(b, bytes(width))
    for char in set(a) & places.keys():
        places[char] = np.packbits(letters == ord(char), bitorder="little").tobytes().ljust(width, b"\0")
    return list(map(places.__getitem__, b))


def _common(a: str, b: str) -> int:
    """How many characters two texts share from the start."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def alike(docs: DataFrame, lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the stored ``pairs`` (``a``, ``b``) of line keys whose texts are within the allowed edits."""

    @F.arrow_udf("array<string>")
    def split(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = letter_table()
        for texts in (batch.slice(start, TEXTS) for batch in batches for start in range(0, len(batch), TEXTS)):
            yield pa.array([lines_of(normalised(text.as_py(), table)) for text in texts], pa.list_(pa.string()))

    @F.arrow_udf("boolean")
    def resemble(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in batches:
            pairs = zip(left.to_pylist(), right.to_pylist(), strict=True)
            yield pa.array(pairs_within_edits([(a, b, int(max(len(a), len(b)) * EDITS)) for a, b in pairs]), pa.bool_())

    wanted = lines.join(pairs.select(F.explode(F.array("a", "b")).alias("line_key")).distinct(), "line_key")
    of_docs = stored(wanted.groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("line_no", "line_key"))).alias("wanted")), "wanted_lines")
    texts = docs.join(of_docs, "doc_id").select("wanted", F.posexplode(split("text")).alias("line_no", "line"))
    texts = texts.select(F.element_at("wanted", F.col("line_no")).alias("line_key"), "line").where("line_key is not null")
    # Rows that share an id may hold other texts; a key stands for one normalised line only.
    texts = texts.where(F.xxhash64("line") == F.col("line_key")).dropDuplicates(["line_key"])
    compared = pairs.join(texts.select(F.col("line_key").alias("a"), F.col("line").alias("line_a")), "a").join(texts.select(F.col("line_key").alias("b"), F.col("line").alias("line_b")), "b")
    # Comparing takes far longer than the size of the texts suggests, so pairs are dealt out by number.
    return compared.repartition(1 + pairs.count() // PAIRS_IN_PART).where(resemble("line_a", "line_b")).select("a", "b")


def alike_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` that connect the keys of different lines that are alike; ``lines`` has one row per key."""
    about = lines.select("line_key", F.col("n_chars").alias("chars"), "even", "odd")
    met = lines_that_meet(lines).join(about, "line_key").join(about.toDF("leader", "leader_chars", "leader_even", "leader_odd"), "leader")
    met = stored(met, "lines_that_meet")
    led = met.where((F.col("line_key") != F.col("leader")) & near_length("chars", "leader_chars") & near_sketch("", "leader_")).select(F.col("line_key").alias("a"), F.col("leader").alias("b")).distinct()
    same = stored(alike(docs, lines, stored(led, "led_lines")), "alike_leaders")
    # Lines that leaders have connected, here or in other blocks, need no comparison; any other pair is still open.
    joined = stored(connected_components(same), "led_groups")
    rest = met.where("line_key <> leader").join(joined.toDF("line_key", "group"), "line_key", "left").join(joined.toDF("leader", "leader_group"), "leader", "left")
    rest = rest.withColumns({"group": F.coalesce("group", "line_key"), "leader_group": F.coalesce("leader_group", "leader")})
    rest = stored(rest.select("part", "line_key", "chars", "even", "odd", "group", (F.col("group") == F.col("leader_group")).alias("led")), "compared_lines")
    open_pair = (F.col("l.group") != F.col("r.group")) & ((F.col("l.line_key") < F.col("r.line_key")) | F.col("r.led"))
    pairs = rest.where("not led").alias("l").join(rest.alias("r"), (F.col("l.part") == F.col("r.part")) & (F.col("l.line_key") != F.col("r.line_key")) & open_pair & near_length("l.chars", "r.chars") & near_sketch("l.", "r."))
    pairs = pairs.select(F.least("l.line_key", "r.line_key").alias("a"), F.greatest("l.line_key", "r.line_key").alias("b")).distinct()
    return joined.toDF("a", "b").union(alike(docs, lines, stored(pairs, "open_pairs")))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``removed`` (line numbers from 0) of the documents that hold repeats of earlier lines.

    The first line of a group, by document and line number, stays.
    """
    hashed = stored(line_hashes(docs), "line_hashes")
    first = F.min(F.struct("doc_id", "line_no", "n_chars", "even", "odd", "parts"))
    lines = stored(hashed.groupBy("line_key").agg(first.alias("first")).select("line_key", "first.*"), "distinct_lines")
    groups = connected_components(alike_lines(docs, lines)).withColumnRenamed("id", "line_key")
    firsts = lines.select("line_key", F.struct("doc_id", "line_no").alias("first"))
    grouped = firsts.join(groups, "line_key")
    leaders = grouped.groupBy("component").agg(F.min("first").alias("leader"))
    led = grouped.join(leaders, "component").select("line_key", "leader")
    firsts = firsts.join(led, "line_key", "left").select("line_key", F.coalesce("leader", "first").alias("first"))
    later = hashed.select("doc_id", "line_no", "line_key").join(firsts, "line_key").where(F.struct("doc_id", "line_no") != F.col("first"))
    return stored(later.groupBy("doc_id").agg(F.collect_set("line_no").alias("removed")), "removed_lines")


def dedup_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and any others) without repeated lines, plus ``n_removed``.

    Lines of fewer than nine letters, digits and spaces between words always stay, and so does the order of lines.  A
    null text stays null; a text of repeats only becomes empty.  Rows that share an id
    count as one document and lose the same lines.
    """
    removed = repeated_lines(docs.select("doc_id", "text").where("doc_id is not null")).withColumnRenamed("removed", "__removed")
    found = docs.drop("n_removed").join(removed, "doc_id", "left")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("__removed", i)), "\n")
    return found.withColumns({"text": F.when(F.col("__removed").isNull(), F.col("text")).otherwise(kept), "n_removed": F.coalesce(F.size("__removed"), F.lit(0))}).drop("__removed")
