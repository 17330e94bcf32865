"""Detect exact duplicates by progressive refinement, using only DataFrame operations.

Documents are grouped by length and then by prefix hash, pruning singleton groups at each step. Only the
remaining candidates are read again and hashed in full. Text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineweave.llm.corpus import texts
from lineweave.llm.summaries import KeyBitmap
from lineweave.runtime.checkpoints import lookup, written


def remove_whitespace(text: Column | str) -> Column:
    """Remove ASCII whitespace to normalize text for comparison."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def _filter_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    duplicate_keys = df.groupBy(*keys).count().where("count > 1").drop("count")
    return df.join(lookup(duplicate_keys), list(keys), "left_semi")


def find_exact_duplicates(
    docs: DataFrame, prefix_chars: int = 64, report: Mapping[str, Column] | None = None
) -> DataFrame:
    """Group documents whose texts are identical after removing ASCII whitespace.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size`` and ``kept``, followed by
    the named expressions over ``text`` in ``report``. Each group keeps the row with the most code
    points, breaking ties by smallest ID. Null, empty and blank texts form one group. Duplicate rows all
    count towards the group size, and exactly one row per group is marked ``kept``.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    report_struct = F.struct(
        "doc_id", *(column.alias(name) for name, column in (report or {}).items())
    ).alias("reported")
    doc_texts = texts(docs).drop("text_key")
    fingerprints = written(
        doc_texts.select(
            "doc_id", report_struct, remove_whitespace("text").alias("content")
        ).selectExpr(
            "doc_id",
            "reported",
            "octet_length(content) AS length",
            f"xxhash64(left(content, {prefix_chars})) AS prefix",
        )
    )
    candidate_bitmap = KeyBitmap.of(
        _filter_duplicate_keys(
            _filter_duplicate_keys(fingerprints, "length"), "length", "prefix"
        ),
        "doc_id",
    )

    rank = F.struct(
        (-F.char_length("text")).alias("brevity"),
        "doc_id",
        F.monotonically_increasing_id().alias("copy"),
    )
    digest = F.unhex(F.sha2(remove_whitespace("text"), 256))
    hashed = written(
        candidate_bitmap.select(doc_texts).select(
            report_struct, rank.alias("rank"), digest.alias("digest")
        )
    )
    groups = hashed.groupBy("digest").agg(
        F.expr("min(rank) AS best"), F.expr("count(*) AS group_size")
    )
    grouped_docs = hashed.join(lookup(groups), "digest").selectExpr(
        "reported",
        "best.doc_id AS keep_id",
        "group_size",
        "rank.copy = best.copy AS kept",
    )
    unique_docs = candidate_bitmap.select(fingerprints, marked=False).selectExpr(
        "reported", "doc_id", "1L", "true"
    )
    return grouped_docs.union(unique_docs).select(
        "reported.doc_id",
        "keep_id",
        "group_size",
        "kept",
        *(F.col("reported")[name].alias(name) for name in report or {}),
    )
