"""Build training batches from raw documents: language filtering, near-dedup, substring dedup, mixing and packing.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
return the ``documents`` schema. Every stage processes texts of any length without truncation, ignores extra columns,
and returns an empty DataFrame for empty input. Usage::

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfit.frames import project
from tierfit.llm.language_id import filter_by_language_score, train_language_filters
from tierfit.llm.mixing import build_damped_mixture, select_mixture_documents
from tierfit.llm.packing import BytePairTokenizer, pack_by_length
from tierfit.llm.simhash import deduplicate_by_component, simhash_near_duplicates
from tierfit.llm.substring_dedup import remove_repeated_passages
from tierfit.session import build_session, resolve_output_dir

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language filters on the labeled documents and drop texts that match no known language.

    Each text is scored against the n-grams of the other texts, so junk is dropped even if it has a language label.
    Null texts and texts with no letters are dropped. A document with a null ``lang`` is kept if its language is
    recognised. If no document is labeled, there is no training data and all remaining texts are kept. Duplicate rows
    are kept or dropped together.
    """
    docs = _select_document_columns(docs)
    return _select_document_columns(
        filter_by_language_score(docs, train_language_filters(docs, corroborate=True))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping exactly one row with the lowest ``doc_id`` per near-duplicate cluster.

    Null and empty texts form a single cluster. Rows with a null ``doc_id`` are dropped.
    """
    docs = _select_document_columns(docs)
    return deduplicate_by_component(
        docs, simhash_near_duplicates(docs, shingle_words=3, max_distance=3)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words found in an earlier document, and recompute ``n_chars`` for changed texts.

    A document is dropped if all its words are removed, and unchanged if none are, even if its text is null or empty.
    Duplicate rows are not matched against each other, and rows with a null ``doc_id`` pass through unchanged.
    """
    deduped_df = remove_repeated_passages(_select_document_columns(docs), window=50)
    is_modified = F.col("n_removed") > 0
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
    return _select_document_columns(
        deduped_df.filter(
            ~is_modified | (F.col("n_removed") < F.col("n_words"))
        ).withColumn("n_chars", n_chars)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources, downsampling the largest to their target share.

    Documents with a null ``source`` are treated as one source. Null and empty texts do not count toward a source's
    share, while every duplicate row does. Scheduling ties between blocks are broken in favour of the larger source.
    """
    docs = _select_document_columns(docs)
    return select_mixture_documents(docs, build_damped_mixture(docs))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack the sequences into length-bucketed batches, preserving the mixture order.

    Long texts are split into multiple sequences, null or empty texts yield one token, and duplicate rows are all packed.
    Ties between equally good bucket lengths are broken in favour of the shorter ones.
    """
    tokenizer = BytePairTokenizer.load()
    return pack_by_length(
        docs, tokenizer, end_token=tokenizer.end_token, keep_order=True
    )


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_batches),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the stages on ``<sf_dir>/documents.parquet`` and return the last one's table.

    Each stage is written as Parquet to ``<out_dir>/<stage>`` and read back, so a lost executor repeats no
    earlier stage. By default ``out_dir`` is a new folder under ``spark.checkpoint.dir``. Nothing is overwritten.
    """
    output_dir = resolve_output_dir(spark, "corpus_pipeline", out_dir)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in PIPELINE_STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{output_dir}/{name}")
    return docs


def _select_document_columns(df: DataFrame) -> DataFrame:
    """Select only the ``documents`` columns, so extra columns cannot collide with those a stage adds."""
    return project(df, DOCUMENT_COLUMNS)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training batches."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("out_dir", help="a new folder for the stages' tables")
    arguments = parser.parse_args()
    run_pipeline(build_session(), arguments.data_dir, arguments.out_dir).show()
