"""Joins and rankings that stay distributed when keys are heavily skewed.

Adaptive execution splits a key that is large in bytes on one side of a join. It cannot detect a
key with moderate inputs but a huge join output, and it never splits a window partition. These
helpers handle those cases without losing any result rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineweave.runtime.checkpoints import (
    checkpoint,
    lookup,
    materialize_with_size_and_metrics,
)
from lineweave.runtime.parallel import get_task_count

# A join side with at most this many rows per key causes only limited fan-out.
FEW_ROWS = 64
TILE_SIDE = 1024
MAX_TILE_TASKS = 100_000
GROUP_ROWS = 1_000_000


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys``, splitting each hot key into a grid of tiles of about ``TILE_SIDE ** 2`` row pairs.

    Each record is hashed to one row or column of its key's grid and replicated along it, so every pair is
    joined in exactly one tile. Both inputs are read twice and should be materialized or cheap to recompute.
    """
    keys = list(keys)
    tagged_keys_df = left.selectExpr(*keys, "1D AS l", "0D AS r").union(
        right.selectExpr(*keys, "0D", "1D")
    )
    grid, metrics = materialize_with_size_and_metrics(
        tagged_keys_df.groupBy(*keys)
        .agg(
            F.expr("sum(l) AS l"),
            F.expr(f"ceil(sum(l) * sum(r) / {TILE_SIDE**2}) AS tiles"),
        )
        .where("tiles > 1")
        .selectExpr(*keys, "tiles", f"least(ceil(l / {TILE_SIDE}), tiles) AS grid_rows")
        .selectExpr(*keys, "grid_rows", "ceil(tiles / grid_rows) AS grid_columns"),
        tiles="sum(grid_rows * grid_columns)",
    )
    if not grid.rows:
        return left.join(right.hint("merge"), keys)
    num_partitions = max(
        get_task_count(left.sparkSession), min(metrics["tiles"], MAX_TILE_TASKS)
    )
    tile_keys = [*keys, "tile_row", "tile_column"]

    def assign_tiles(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        columns = df.columns
        return (
            df.join(grid.joinable, keys, "left")
            .selectExpr(
                *columns,
                f"pmod(xxhash64({', '.join(columns)}), coalesce(grid_{hash_axis}s, 1)) AS tile_{hash_axis}",
                f"explode(sequence(0L, coalesce(grid_{replicate_axis}s, 1) - 1)) AS tile_{replicate_axis}",
            )
            .repartition(num_partitions, *tile_keys)
        )

    joined_df = assign_tiles(left, "row", "column").join(
        assign_tiles(right, "column", "row").hint("merge"), tile_keys
    )
    return joined_df.drop("tile_row", "tile_column")


def with_min_by_key(
    df: DataFrame, values_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the minimum ``value_col`` in ``values_df`` for each row's ``keys``, or null if there is no match.

    Key matching is null-safe, and ``values_df`` should have few rows per key. Both inputs are range-partitioned
    by key, which compresses long IDs far better than a join's hash partitioning. Keys with more than
    ``GROUP_ROWS`` rows are salted. Both inputs should be materialized or cheap to recompute.
    """
    key_hash = F.xxhash64(*keys)
    counts_df = df.groupBy(key_hash.alias("hot")).count().where(f"count > {GROUP_ROWS}")
    hot_keys_df = lookup(
        counts_df.selectExpr("hot", f"ceil(count / {GROUP_ROWS}) AS parts")
    )

    def add_salt(input_df: DataFrame, *exprs: str) -> DataFrame:
        return input_df.join(hot_keys_df, key_hash == F.col("hot"), "left").selectExpr(
            *input_df.columns, *exprs
        )

    salted_df = add_salt(
        df,
        f"pmod(xxhash64({', '.join(df.columns)}), coalesce(parts, 1)) AS part",
        "true AS asks",
    )
    replicated_df = add_salt(
        values_df, "explode(sequence(0L, coalesce(parts, 1) - 1)) AS part"
    )
    return (
        salted_df.unionByName(replicated_df, allowMissingColumns=True)
        .repartitionByRange(*keys, "part")
        .withColumn(value_col, F.min(value_col).over(Window.partitionBy(*keys, "part")))
        .where("asks")
        .select(*df.columns, value_col)
    )


def prefilter_top_n(
    df: DataFrame, key: str, order_by: Mapping[str, str], n: int
) -> DataFrame:
    """Keep the top ``n`` rows per ``key`` in each Arrow batch, so a later ranking has fewer rows to sort.

    ``order_by`` maps non-null columns to ``ascending`` or ``descending``. Nothing is shuffled or spilled.
    """

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_ids = batch[key].dictionary_encode(null_encoding="encode").indices
            ordered = batch.append_column("group_no", group_ids).sort_by(
                [("group_no", "ascending"), *order_by.items()]
            )
            sorted_ids = ordered["group_no"].to_numpy()
            ranks = np.arange(len(sorted_ids)) - np.searchsorted(sorted_ids, sorted_ids)
            yield ordered.select(batch.schema.names).filter(pa.array(ranks < n))

    return df.mapInArrow(filter_batches, df.schema)


def get_max_group_size(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the number of rows in the largest group."""
    return df.groupBy(*keys).count().selectExpr("coalesce(max(count), 0)").first()[0]


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group as the ``bigint`` column ``output_col``.

    Groups of up to ``GROUP_ROWS`` rows use a plain window. If any group is larger, rows are range-partitioned,
    numbered within each partition, and offset by their group's row count in preceding partitions.
    """
    keys = list(keys)
    if get_max_group_size(df, keys) <= GROUP_ROWS:
        return df.withColumn(
            output_col,
            F.row_number()
            .over(Window.partitionBy(*keys).orderBy(*order_by))
            .cast("bigint"),
        )
    ranged_df = checkpoint(
        df.repartitionByRange(*keys, *order_by).selectExpr(
            "*",
            f"struct({', '.join(keys)}) AS slice_group",
            "spark_partition_id() AS slice_no",
        )
    )
    offsets_df = (
        ranged_df.groupBy("slice_group", "slice_no")
        .count()
        .selectExpr(
            "slice_group",
            "slice_no",
            "sum(count) OVER (PARTITION BY slice_group ORDER BY slice_no) - count AS earlier",
        )
    )
    return (
        ranged_df.withColumn(
            output_col,
            F.row_number().over(
                Window.partitionBy("slice_group", "slice_no").orderBy(*order_by)
            ),
        )
        .join(lookup(offsets_df), ["slice_group", "slice_no"])
        .selectExpr(*df.columns, f"earlier + {output_col} AS {output_col}")
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based rank in ``rank_col``.

    While any group is too large for one task, rows are salted and reduced to the top ``n`` per key and salt.
    """

    def keep_top_n(input_df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn(rank_col, rank).where(f"{rank_col} <= {n}")

    rows_per_salt = max(GROUP_ROWS, 4 * n)
    max_group_size = get_max_group_size(df, keys)
    while max_group_size > rows_per_salt:
        num_salts = max_group_size // rows_per_salt + 1
        df = keep_top_n(
            df, *keys, F.expr(f"pmod(xxhash64({', '.join(df.columns)}), {num_salts})")
        ).drop(rank_col)
        max_group_size = num_salts * n
    return keep_top_n(df, *keys)
