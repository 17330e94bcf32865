"""Pipeline that turns raw documents into packed training sequences using the ``lineweave.llm`` operators.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables, and processes the full output of the previous stage. All stages except the
last preserve their input columns, regardless of name. Null text is treated as empty, rows with a null ``doc_id``
are dropped, text is never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from lineweave.llm.decontamination import drop_contaminated
from lineweave.llm.importance import drop_low_quality
from lineweave.llm.line_chunks import remove_repeated_chunks
from lineweave.llm.queries import (
    SIMHASH_MAX_DISTANCE,
    SIMHASH_SHINGLE_WORDS,
    read_documents,
    pack_corpus,
    table,
)
from lineweave.llm.simhash import (
    drop_near_duplicates_by_original_text,
    drop_near_duplicates,
)
from lineweave.runtime.checkpoints import written


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by importance resampling towards documents labelled high quality. Duplicates are kept or dropped together."""
    return drop_low_quality(docs, table(spark, sf_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate multi-line chunks and recompute ``n_chars`` if it is an integer column. No rows are dropped."""
    cleaned = remove_repeated_chunks(docs)
    if "n_chars" not in docs.columns or not isinstance(
        docs.schema["n_chars"].dataType, IntegralType
    ):
        return cleaned
    return cleaned.withColumn(
        "n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)
    )


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of near-duplicates. All empty texts form one group.

    Rows that match their ``documents`` record, possibly with lines removed, are first compared by original text.
    All remaining rows are then compared by current text.
    """
    docs = drop_near_duplicates_by_original_text(
        docs, read_documents(spark, sf_dir), SIMHASH_SHINGLE_WORDS, SIMHASH_MAX_DISTANCE
    )
    return drop_near_duplicates(docs, SIMHASH_SHINGLE_WORDS, SIMHASH_MAX_DISTANCE)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Duplicates are kept or dropped together."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences, returning one row per segment with its ids."""
    return pack_corpus(docs)


STAGES = [
    ("quality_classifier", quality_classifier),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared directory as Parquet and reading it back."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
