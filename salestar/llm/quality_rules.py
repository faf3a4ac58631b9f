"""Quality rules whose cutoffs are proven on labelled texts to lose few good ones.

Texts are measured by a few shares (symbols, repeated lines, repeated passages,
capitals).  For each share the declared cutoffs are tried from the most lenient
to the strictest on the labelled good texts of a stratum.  A cutoff stands only if the
exact binomial (Clopper-Pearson) bound says that it rejects at most the allowed share
of good texts; the first one that fails ends the series, so the series counts as one
test, and the error chance is divided among all series (Bonferroni).  Where there are
too few labels to prove anything, nothing is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: White space that separates words.
SPACE = r"[\x20\x09-\x0D]+"
#: Words in a window whose repetition counts.
WINDOW = 8
#: Rules: a share between 0 and 1, rejected from a cutoff on; tried in this order.
CUTOFFS = {
    "symbol_share": (0.5, 0.3, 0.2, 0.1, 0.05),
    "repeated_line_share": (0.8, 0.6, 0.4, 0.3, 0.2),
    "repeated_word_share": (0.8, 0.6, 0.4, 0.3, 0.2),
    "shouted_share": (0.9, 0.7, 0.5, 0.3),
}


def once(value: Column, then) -> Column:
    """``then(value)`` with ``value`` computed a single time."""
    return F.element_at(F.transform(F.array(value), then), 1)


def repeated_words(words: Column) -> Column:
    """How many words lie in windows of eight that occur twice or more in ``words``.

    Windows are compared by 64-bit hashes.
    """
    # Hashes of one word make those of two, of four and of eight.
    doubled = lambda step: lambda hashes: F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))
    hashes = once(once(once(F.transform(words, lambda word: F.xxhash64(word)), doubled(1)), doubled(2)), doubled(4))
    hashes = once(hashes, lambda hashes: F.slice(hashes, 1, F.size(hashes) - WINDOW + 1))

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(once(F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), covered))

    def covered(ordered: Column) -> Column:
        same = lambda x, j: F.coalesce(F.get(ordered, j)["h"] == x["h"], F.lit(False))
        repeated = F.transform(F.filter(ordered, lambda x, j: same(x, j - 1) | same(x, j + 1)), lambda x: x["i"])
        return once(F.sort_array(repeated), lambda at: F.aggregate(F.transform(at, lambda i, j: F.least(F.coalesce(F.get(at, j + 1) - i, F.lit(WINDOW)), F.lit(WINDOW))), F.lit(0), lambda total, n: total + n))

    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(once(hashes, count)).cast("long")


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add word counts and shares of each whole text; a null text counts as empty, and its shares are 0.

    ``word_chars``: characters in words; ``n_symbols``: characters of ``#*$%&|<>``;
    ``n_dup_lines``: lines with a word that equal an earlier line;
    ``n_repeat_words``: words in windows of eight found twice or more.
    Existing columns of these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def counts(words: Column) -> Column:
        joined = F.array_join(words, "")
        return F.struct(
            F.size(words).cast("long").alias("n_words"), F.char_length(joined).cast("long").alias("word_chars"), repeated_words(words).alias("n_repeat_words"),
        )

    line_counts = once(lines, lambda lines: F.struct(F.size(lines).cast("long").alias("n_lines"), (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines")))
    measured = docs.withColumns(
        {
            "__words": once(words, counts),
            "__lines": line_counts,
            "n_symbols": (F.char_length(text) - F.char_length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).cast("long"),
            "__capitals": F.char_length(F.regexp_replace(text, r"\P{Lu}+", "")),
        }
    )
    share = lambda part, whole: F.coalesce(F.try_divide(part.cast("double"), whole), F.lit(0.0))
    named = {name: F.col(f"__words.{name}") for name in ("n_words", "word_chars", "n_repeat_words")} | {name: F.col(f"__lines.{name}") for name in ("n_dup_lines",)}
    shares = {
        "symbol_share": share(F.col("n_symbols"), F.col("__words.word_chars")),
        "repeated_line_share": share(F.col("__lines.n_dup_lines"), F.col("__lines.n_lines")),
        "repeated_word_share": share(F.col("__words.n_repeat_words"), F.col("__words.n_words")),
        "shouted_share": share(F.col("__capitals"), F.col("__words.word_chars")),
    }
    return measured.withColumns(named | shares).drop("__words", "__lines", "__capitals")


def binomial_tail(rows: Column, rejected: Column, share: float) -> Column:
    """Chance of at most ``rejected`` rejections among ``rows`` texts if each were rejected with probability ``share``.

    The exact sum of binomial terms, carried in logarithms.
    """
    odds = F.lit(share / (1 - share))
    start = F.struct((rows * F.log(F.lit(1 - share))).alias("term"), (rows * F.log(F.lit(1 - share))).alias("total"))

    def add(done: Column, k: Column) -> Column:
        term = done["term"] + F.log((rows - k + 1) / k * odds)
        return F.struct(term.alias("term"), (F.greatest(term, done["total"]) + F.log1p(F.exp(-F.abs(term - done["total"])))).alias("total"))

    steps = F.when(rejected > 0, F.sequence(F.lit(1).cast("long"), rejected)).otherwise(F.expr("cast(array() as array<bigint>)"))
    return F.aggregate(steps, start, add, lambda done: F.exp(done["total"]))


def proven_cutoffs(labelled: DataFrame, lost_share: float = 0.02, error: float = 0.05) -> DataFrame:
    """The cutoff of every rule that is proven in a stratum: ``stratum``, ``rule``, ``cutoff``.

    ``labelled`` holds ``stratum``, ``good`` (boolean) and the shares.  ``lost_share``
    is what all rules together may reject of a stratum's good texts; with probability
    1 - ``error`` that holds in every stratum at once.  Of the proven cutoffs
    the one that rejects most bad texts stands, the most lenient among equals; a rule
    that rejects none is left out.
    """
    tries = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(i).alias("step"), F.lit(cutoff).alias("cutoff"), (F.col(rule) >= cutoff).alias("rejected")) for rule, cutoffs in CUTOFFS.items() for i, cutoff in enumerate(cutoffs))))
    tried = labelled.select("stratum", "good", tries.alias("t")).groupBy("stratum", "t.rule", "t.step", "t.cutoff").agg(
        F.count_if("good").alias("rows"), F.count_if(F.col("good") & F.col("t.rejected")).alias("lost"), F.count_if(~F.col("good") & F.col("t.rejected")).alias("caught")
    )
    allowed = lost_share / len(CUTOFFS)
    strata = F.size(F.collect_set("stratum").over(Window.partitionBy(F.lit(0))))
    tried = tried.withColumn("series", strata * len(CUTOFFS))
    proven = (F.col("lost") < F.col("rows") * allowed) & (binomial_tail(F.col("rows"), F.least("lost", F.ceil(F.col("rows") * allowed)), allowed) <= error / F.col("series"))
    so_far = Window.partitionBy("stratum", "rule").orderBy("step")
    standing = tried.withColumn("proven", F.min(F.coalesce(proven, F.lit(False)).cast("int")).over(so_far) == 1).where("proven and caught > 0")
    return standing.groupBy("stratum", "rule").agg(F.max_by("cutoff", F.struct("caught", "cutoff")).alias("cutoff"))


def apply_cutoffs(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``passed``: whether no share of the text reaches a proven cutoff of its ``stratum``."""
    by_stratum = cutoffs.groupBy("stratum").agg(*(F.max(F.when(F.col("rule") == rule, F.col("cutoff"))).alias(f"__{rule}") for rule in CUTOFFS))
    reached = F.lit(False)
    for rule in CUTOFFS:
        reached = reached | F.coalesce(F.col(rule) >= F.col(f"__{rule}"), F.lit(False))
    return measured.join(by_stratum, "stratum", "left").withColumn("passed", ~reached).drop(*(f"__{rule}" for rule in CUTOFFS))
