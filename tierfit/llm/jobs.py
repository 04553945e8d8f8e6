"""Jobs that run each operator on a full table in a data directory, using the project's standard settings.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality) for a subset
of them, ``embeddings`` (vec_id, embedding), ``benchmark`` (text) and ``conversations`` (conv_id, turn, role, text),
each stored as ``<name>.parquet``.
"""

from __future__ import annotations

import json
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfit.frames import frozen
from tierfit.llm.byte_pairs import decode_documents, encode_documents
from tierfit.llm.embedding_dedup import embedding_near_duplicates
from tierfit.llm.importance import (
    sample_by_weight,
    add_importance_weights,
    fit_importance_model,
    resample_documents,
)
from tierfit.llm.language_id import identify_language, train_language_filters
from tierfit.llm.mixing import char_count, build_damped_mixture, interleave
from tierfit.llm.packing import BytePairTokenizer, pack_by_length
from tierfit.llm.periodic_runs import find_periodic_runs
from tierfit.llm.quality_classifier import (
    train_word_vectors,
    score_quality,
    train_quality_classifier,
)
from tierfit.llm.quality_rules import apply_rules, calibrate_thresholds
from tierfit.llm.sharding import assign_shards, rendezvous_shard
from tierfit.llm.simhash import simhash_near_duplicates
from tierfit.llm.substring_dedup import remove_repeated_passages
from tierfit.llm.text_signals import measure_texts
from tierfit.llm.tool_calls import format_tool_chats
from tierfit.llm.vocabulary import Vocabulary

GOOD_QUALITY_THRESHOLD = 0.7


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents whose labels are held out from training for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id among its near-duplicates."""
    groups = simhash_near_duplicates(_read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the held-out labels."""
    docs = _read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _read_table(spark, data_dir, "labels").filter(~is_held_out())
    scored = score_quality(
        docs, train_quality_classifier(docs, labels, train_word_vectors(docs))
    )
    score = F.col("quality_score")
    predicted = (score >= GOOD_QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages duplicated from earlier documents, and report word counts and a hash of the remaining words."""
    cleaned = remove_repeated_passages(
        _read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", _hash_words("text").alias("kept_sha256")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interleave all document chunks using a source mixture that downweights large sources."""
    sizes = frozen(
        _read_table(spark, data_dir, "documents").select(
            "doc_id", "source", char_count().alias("n_chars")
        )
    )
    return interleave(
        sizes, build_damped_mixture(sizes, F.col("n_chars")), F.col("n_chars")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the base quality rules and thresholds calibrated for its language."""
    docs = _read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    signals = frozen(measure_texts(docs).drop("text"))
    results = apply_rules(
        signals, calibrate_thresholds(signals, _read_table(spark, data_dir, "labels"))
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return results.select("doc_id", *count_cols, "base_failed", "kept", failed_rules)


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign documents to equally weighted shards by id, and also report their assignment with one more shard."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    metadata_cols = (F.length(content).cast("bigint") + 1).alias("size"), F.crc32(
        content
    ).alias("text_crc32")
    docs = frozen(
        _read_table(spark, data_dir, "documents").select("doc_id", *metadata_cols)
    )
    assigned = assign_shards(
        docs.withColumn("law", F.lit("key")),
        [1.0] * shards,
        tie_breakers=["text_crc32"],
    )
    return assigned.withColumn(
        "grown_shard", rendezvous_shard(F.col("doc_id"), [1.0] * (shards + 1))
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vector's neighbours at cosine similarity >= 0.95, and flag one to keep per connected component."""
    return embedding_near_duplicates(_read_table(spark, data_dir, "embeddings"))


def length_batches(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Tokenize the documents and assign each sequence a position in a batch of similar-length sequences."""
    return pack_by_length(
        _read_table(spark, data_dir, "documents"), BytePairTokenizer.load(vocabulary)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with filters trained without the held-out documents."""
    docs = _read_table(spark, data_dir, "documents")
    predictions = identify_language(
        docs.select("doc_id", "text"),
        train_language_filters(docs.filter(~is_held_out())),
    )
    return predictions.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def canonical_chats(
    spark: SparkSession, data_dir: str, tools_file: str | None = None
) -> DataFrame:
    """Format each conversation as canonical JSON, with its tool calls linked, ordered and validated.

    ``tools_file`` is a local JSON file that maps each tool's name to the JSON Schema of its arguments. If it is
    omitted, every call is reported as using an unknown tool.
    """
    tools = json.loads(Path(tools_file).read_bytes()) if tools_file else {}
    return format_tool_chats(_read_table(spark, data_dir, "conversations"), tools)


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight every document by its similarity to the benchmark texts, and rank the sampled 10%."""
    docs = _read_table(spark, data_dir, "documents").select("doc_id", "text")
    weighted = add_importance_weights(
        docs, fit_importance_model(docs, _read_table(spark, data_dir, "benchmark"))
    )
    return sample_by_weight(weighted.drop("text")).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def benchmark_like_documents(
    spark: SparkSession, data_dir: str, percent: int = 10
) -> DataFrame:
    """Sample a percentage of documents weighted by benchmark similarity, and return the full rows with their ranks."""
    docs = _read_table(spark, data_dir, "documents")
    target = _read_table(spark, data_dir, "benchmark")
    return resample_documents(docs, target, share=percent / 100)


def documents_without_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents with each periodic run collapsed to one period and ``n_chars`` recomputed."""
    docs = _read_table(spark, data_dir, "documents")
    with_runs = find_periodic_runs(docs.select(F.struct("*").alias("document"), "text"))
    text = F.col("collapsed")
    collapsed_doc = (
        F.col("document")
        .withField("text", text)
        .withField("n_chars", F.length(text).cast("bigint"))
    )
    return with_runs.select(collapsed_doc.alias("document")).select("document.*")


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's periodic runs, with a hash of the words remaining after they are collapsed."""
    return periodic_runs_report(_read_table(spark, data_dir, "documents"))


def periodic_runs_report(docs: DataFrame) -> DataFrame:
    """Return each document's run count, longest run, and hashes of its runs and its collapsed words."""
    with_runs = find_periodic_runs(docs.select("doc_id", "text"))
    # Runs are sorted by start and period, so ties for the longest run are broken in that order.
    longest_run = F.get(
        "runs",
        F.array_position("runs.length", F.array_max("runs.length")).cast("int") - 1,
    )
    lines = F.transform(
        "runs",
        lambda run: F.format_string("%s,%s,%s\n", run.start, run.length, run.period),
    )
    return with_runs.withColumn("longest", longest_run).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "longest.*",
        F.expr("1000 * longest.length DIV longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        _hash_words("collapsed").alias("collapsed_sha256"),
    )


def document_tokens(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return the token ids of every document, without truncation."""
    return encode_documents(
        _read_table(spark, data_dir, "documents"), Vocabulary.load(vocabulary)
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and hashes of the token ids and decoded text."""
    vocab = Vocabulary.load(vocabulary)
    return decode_documents(
        encode_documents(_read_table(spark, data_dir, "documents"), vocab), vocab
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _hash_words(text: str) -> Column:
    single_spaced = F.regexp_replace(
        F.coalesce(text, F.lit("")), r"\s\s+|[\x09-\x0D]", " "
    )
    return F.sha2(F.trim(single_spaced), 256)


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
