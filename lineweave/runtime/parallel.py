"""Helpers for running Spark jobs concurrently and partitioning their inputs evenly."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

# Typical row group size. Larger files are already split across multiple tasks.
SPLIT_BYTES = 128 * 1024 * 1024


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks for a compute-heavy stage, regardless of input size."""
    configured = spark.conf.get("spark.sql.shuffle.partitions", None) or ""
    return max(
        spark.sparkContext.defaultParallelism,
        int(configured) if configured.isdigit() else 0,
    )


def repartition_for_compute(frame: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows across all cores before a compute-heavy step."""
    return frame.repartition(get_task_count(frame.sparkSession), F.xxhash64(*keys))


def repartition_if_few_files(frame: DataFrame, key: str) -> DataFrame:
    """Apply :func:`repartition_for_compute` only if the input files are too few and too small to use all cores."""
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    if len(frame.inputFiles()) >= num_cores:
        return frame
    size_bytes = int(
        str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        repartition_for_compute(frame, key)
        if size_bytes < num_cores * SPLIT_BYTES
        else frame
    )


def prepare_for_skew_join(aggregate: DataFrame) -> DataFrame:
    """Prepare an unmaterialized aggregate as the one-row-per-key side of a skewed join.

    Without the hint, the join would reuse the aggregate's partitioning, and adaptive execution
    splits a hot key only if each side has its own exchange.
    """
    return aggregate.hint("rebalance")


def deduplicate_rows(frame: DataFrame) -> DataFrame:
    """Deduplicate rows of long strings, which Spark hashes much faster as one struct than as separate columns."""
    return frame.selectExpr("struct(*) AS whole").distinct().selectExpr("whole.*")


def deduplicate_and_sort(frame: DataFrame, *sort_keys: str) -> DataFrame:
    """Return the distinct rows, sorted by ``sort_keys`` first and floating-point columns last.

    Adjacent IDs and paths share long prefixes. Range partitioning keeps those rows together, so they compress
    well in this shuffle and downstream, whereas hashing the whole row would scatter them. Duplicates are dropped
    from the sorted output, so a task needs no second copy in a hash table. ``frame`` should be materialized or
    cheap to recompute.
    """
    # A window normalizes floating-point keys, so it would not reuse a range partitioning on them.
    float_cols = [
        column for column, dtype in frame.dtypes if dtype in ("float", "double")
    ]
    fields = ", ".join(
        column
        for column in dict.fromkeys([*sort_keys, *frame.columns])
        if column not in float_cols
    )
    ranged_df = frame.selectExpr(
        f"struct({fields}) AS whole", *float_cols
    ).repartitionByRange("whole")
    row_number = f"row_number() OVER (PARTITION BY {', '.join(ranged_df.columns)} ORDER BY 0) AS copy_no"
    return (
        ranged_df.selectExpr("*", row_number)
        .where("copy_no = 1")
        .select("whole.*", *float_cols)
        .select(*frame.columns)
    )


def range_partition_and_group(frame: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys``, range-partitioned as in :func:`deduplicate_and_sort`. Suits small groups with long keys."""
    return frame.repartitionByRange(*keys).groupBy(*keys)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names."""
    return reduce(lambda left, right: left.unionByName(right), frames)
