"""The corpus operators applied to stored tables: each query takes ``(spark, source_dir)``.

``source_dir`` holds ``documents.parquet``, ``labels.parquet``, ``benchmark.parquet``
and ``pages.parquet``.  Every query reads its whole table.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salestar.llm import (
    byte_bpe,
    decontamination,
    hidden_markov,
    jaccard_join,
    license_scan,
    line_dedup,
    phrases,
    quality_rules,
    spelling_variants,
    surrogates,
    token_counts,
    toxicity,
    url_filter,
)
from salestar.session import checkpoint_root
from salestar.sources.tables import read_source

#: Toxicity score from which a document is rejected.
TOXIC = 0.7
#: Tokens that a model's context holds.
CONTEXT = 4096
URL_RULES = (
    url_filter.Rule("net", "/", "block"),
    url_filter.Rule("example.net", "/en/", "allow"),
    url_filter.Rule("example.com", "/de/", "block"),
    url_filter.Rule("org", "/fr/", "allow"),
)


def tokenizer_file(name: str = "byte_bpe_50k.tiktoken") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold_of(doc_id: Column, folds: int) -> Column:
    """Which of ``folds`` parts a document falls into, by the CRC of its id as text; 0 without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def token_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of byte-level BPE tokens of each document, with digests of its ids and of the bytes they decode to."""
    docs = read_source(spark, source_dir, "documents").select("doc_id", "text")
    coded = byte_bpe.decode(byte_bpe.encode(docs, tokenizer_file()), tokenizer_file())
    return coded.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def judged_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each page's host, path, deciding rule and verdict."""
    pages = read_source(spark, source_dir, "pages").select("page_id", "url")
    return url_filter.judge(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "log_ratio")


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document inside passages of benchmark items, and which items those are."""
    docs = read_source(spark, source_dir, "documents").select("doc_id", "text")
    checkpoint_root(spark)
    found = decontamination.find_passages(docs, read_source(spark, source_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )


def toxicity_model(spark: SparkSession, docs: DataFrame, source_dir: str) -> toxicity.Model:
    """The model learned from two thirds of the labels, by document id."""
    checkpoint_root(spark)
    return toxicity.train(docs, read_source(spark, source_dir, "labels").where(fold_of(F.col("doc_id"), 3) != 1))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's toxicity score; a third of the labels, by document id, is held out of training."""
    docs = read_source(spark, source_dir, "documents").select("doc_id", "text")
    scored = toxicity.measure(docs, toxicity_model(spark, docs, source_dir))
    return scored.select("doc_id", (fold_of(F.col("doc_id"), 3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "n_matches", "density")


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's group of near duplicates, named by the smallest document id in it."""
    checkpoint_root(spark)
    return jaccard_join.similar_groups(read_source(spark, source_dir, "documents"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts behind each document's quality, and whether it passes the basic rules and the proven cutoffs of its language."""
    checkpoint_root(spark)
    docs = read_source(spark, source_dir, "documents").select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("stratum"))
    measured = quality_rules.measure(docs).drop("text").checkpoint()
    labels = read_source(spark, source_dir, "labels").where("quality is not null").select("doc_id", (F.col("quality") == 1).alias("good"))
    judged = quality_rules.apply_cutoffs(measured, quality_rules.proven_cutoffs(measured.join(labels, "doc_id")))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & F.col("passed")).alias("kept"), *quality_rules.CUTOFFS
    )


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without the lines that repeat earlier ones, nearly or exactly, and how many went."""
    checkpoint_root(spark)
    return line_dedup.dedup_lines(read_source(spark, source_dir, "documents").select("doc_id", "text"))


def language_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's log10 probability under word frequencies and under a hidden Markov model; a tenth is held out."""
    checkpoint_root(spark)
    docs = read_source(spark, source_dir, "documents").select("doc_id", "text", (fold_of(F.col("doc_id"), 10) != 0).alias("training"))
    scored = hidden_markov.score_texts(docs)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's licence, its own or inherited; a document's path is its source, its language and its id."""
    checkpoint_root(spark)
    docs = read_source(spark, source_dir, "documents")
    return license_scan.scan(docs.select("doc_id", "text", F.concat_ws("/", "source", "lang", F.col("doc_id").cast("string")).alias("path")))


def pseudonymised_texts(spark: SparkSession, source_dir: str, key: str | None = None) -> DataFrame:
    """Documents with personal data replaced by surrogates drawn from ``key``, and how many entities each held.

    Without a key, a random one serves this run alone: nobody can compute its surrogates, and other runs have others.
    """
    checkpoint_root(spark)
    return surrogates.replace_entities(read_source(spark, source_dir, "documents").select("doc_id", "text"), key or secrets.token_hex(32))


def word_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of at least five letters with three occurrences or more, and the more frequent form that each is a variant of.

    One in 97 words of a document gets a typing error, always the same one, so that the groups can be judged.
    """
    words = spelling_variants.count_words(read_source(spark, source_dir, "documents"), typo_every=97)
    return spelling_variants.group_variants(words.where((F.char_length("word") >= 5) & (F.col("n") >= 3)))


def token_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 4096 tokens."""
    counted = token_counts.count_tokens(read_source(spark, source_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT).alias("over_limit"))


def common_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 firmest phrases of each language, with the counts behind their rank."""
    return phrases.collocations(read_source(spark, source_dir, "documents"))
