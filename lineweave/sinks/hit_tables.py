"""Partitioned storage for search hits, so jobs on a few resources read only the relevant partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lineweave.operators.search import ORIGIN_PART


def write_hits_by_origin(asset_hits: DataFrame, folder: str) -> None:
    """Append hits to a Parquet table partitioned by a hash of their origin.

    Partitioning directly by origin would create millions of folders and conflate null and empty origins.
    Rebalancing lets multiple tasks write the partition of a skewed origin.
    """
    output_df = asset_hits.drop("origin_part").selectExpr("*", ORIGIN_PART)
    output_df.hint("rebalance", "origin_part").write.parquet(
        folder, mode="append", partitionBy="origin_part"
    )
