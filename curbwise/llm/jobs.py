"""The corpus jobs: each applies one operator to a whole table of a data folder and returns a compact result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwise.llm import (
    language_profiles,
    lexical_search,
    log_templates,
    main_text,
    mixing,
    near_duplicates,
    personal_data,
    quality,
    resampling,
    sharding,
    tiling,
    training_order,
    url_rules,
)
from curbwise.llm.tables import documents, pages

SHARD_DIMENSIONS = ["lang", "source", "n_chars"]
URL_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]


def hilbert_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of eight, in Hilbert order of language, source and length."""
    text = F.col("text")
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    docs = documents(spark, data_dir).select("doc_id", size.alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), *SHARD_DIMENSIONS)
    placed = sharding.hilbert_shards(docs, SHARD_DIMENSIONS, shards=8, ties=["text_crc32", "doc_id"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve_index"
    )


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document, and whether it passes the quality rules."""
    judged = quality.judge_documents(documents(spark, data_dir))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *measures, "base_failed", "kept", F.size("removed_lines").alias("n_removed_lines"), "n_removed_words")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicates.near_duplicate_groups(documents(spark, data_dir)).select("doc_id", "n_shingles", "component_id")


def recurring_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of every document that follow a template recurring across documents."""
    return log_templates.template_report(documents(spark, data_dir)).drop("text_hash")


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of personal data in every document: identifiers, and terms that give them away."""
    found = personal_data.personal_data(documents(spark, data_dir))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base, terms = F.col("base"), F.col("terms")
    # Terms come after the identifiers that start at the same place.
    kinds = F.array(*map(F.lit, [*personal_data.KINDS, "term"]))
    place = lambda span: F.array_position(kinds, span["kind"]).cast("int")
    everything = F.array_sort(F.concat(base, terms), lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(place(a) - place(b)))
    return found.select(
        "doc_id",
        *map(count, personal_data.KINDS),
        F.sha2(personal_data.joined(base), 256).alias("base_sha256"),
        F.when(F.size(terms) == 0, personal_data.joined(base)).otherwise(personal_data.joined(everything)).alias("spans"),
    )


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_text.main_text(pages(spark, data_dir)).withColumn("n_chars", F.length("text").cast("long"))


def training_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token shards in training order; returns the shards.

    The tokenizer is the rank file byte_bpe_50k.tiktoken in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return training_order.write_training_order(documents(spark, data_dir), file.read())


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources takes of every document."""
    return mixing.mix_sources(documents(spark, data_dir)).select("doc_id", "size", "source_size", "target", "taken", "source")


def benchmark_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold most of a benchmark passage."""
    return tiling.find_passages(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def url_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed, by rules and by what its aliases are."""
    table = pages(spark, data_dir)
    return url_rules.judge_urls(table, url_rules.page_redirects(table), URL_RULES)


def ranked_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return lexical_search.search(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones; the rest measures the accuracy."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    docs = documents(spark, data_dir)
    found = language_profiles.predict_languages(docs, language_profiles.learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def importance_draw_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn for their likeness to the benchmark texts."""
    target = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return resampling.importance_ranks(documents(spark, data_dir), target).select("doc_id", "n_features", "weight", "score", "rank")
