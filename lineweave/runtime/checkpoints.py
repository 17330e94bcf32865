"""Reliable checkpoints for intermediate results, and broadcast hints based on measured size.

All data is written to the shared directory set by ``spark.checkpoint.dir``, so results survive
executor loss.
"""

from __future__ import annotations

import sys
import tempfile
import threading
import uuid
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, TimestampType

from lineweave.runtime.parallel import prepare_for_skew_join

BROADCAST_BYTES = 64 * 1024 * 1024
KEY_ROW_BYTES = 24
TABLE_CODEC = "zstd"

_folder_lock = threading.Lock()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint directory. Only local sessions can fall back to a temporary one."""
    sc = spark.sparkContext
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not checkpoint_dir and sc.master.split("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="lineweave-"))
        return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` and truncate its Spark lineage."""
    get_checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()


def written(frame: DataFrame, compression: str | None = None) -> DataFrame:
    """Truncate Spark lineage by writing ``frame`` to Parquet and reading it back.

    A checkpoint inherits its plan's size estimate, which grows across iterative self-joins until
    query planning stalls. Reading from Parquet resets the estimate to the actual size.
    """
    path = new_scratch_folder(frame.sparkSession, "table")
    frame.write.parquet(path, compression=compression)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def checkpoint_columnar(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as compressed Parquet.

    For large tables of IDs and paths, this uses a fraction of the storage of a regular checkpoint.
    """
    return written(frame, TABLE_CODEC)


def materialize_with_metrics(
    frame: DataFrame, checkpoint_fn=checkpoint, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``frame`` and compute the SQL aggregates in ``metrics`` in the same pass."""
    observation = Observation()
    materialized = checkpoint_fn(
        frame.observe(
            observation, *(F.expr(f"{sql} AS {name}") for name, sql in metrics.items())
        )
    )
    return materialized, observation.get


@dataclass(frozen=True)
class SizedFrame:
    """A materialized DataFrame with measured upper bounds on its row count and uncompressed size in bytes."""

    frame: DataFrame
    rows: int
    bytes: int

    @property
    def is_small(self) -> bool:
        """Whether the DataFrame fits within the broadcast threshold."""
        return self.bytes <= BROADCAST_BYTES

    @property
    def joinable(self) -> DataFrame:
        """The DataFrame with a join hint: broadcast if it is small enough, otherwise sort-merge.

        A materialized DataFrame enters a shuffle join through a plain exchange, which adaptive query
        execution (AQE) requires in order to split skewed partitions on the other side.
        """
        return self.frame.hint("broadcast" if self.is_small else "merge")

    @property
    def has_few_keys(self) -> bool:
        """Whether one 64-bit key per row fits within the broadcast threshold."""
        return self.rows * KEY_ROW_BYTES <= BROADCAST_BYTES

    def keys(self, key: str) -> DataFrame:
        """Select a 64-bit ``key`` for the right side of a semi join, broadcasting the result if it is small enough."""
        keys = self.frame.selectExpr(key)
        return (
            keys.hint("broadcast")
            if self.has_few_keys
            else prepare_for_skew_join(keys.distinct())
        )

    def where(self, condition: str) -> SizedFrame:
        """Filter rows, keeping the existing size bounds."""
        return replace(self, frame=self.frame.where(condition))

    def select(self, *expressions: str, copies: int = 1) -> SizedFrame:
        """Select and rename columns. If an expression explodes rows, set ``copies`` to the fan-out factor."""
        return SizedFrame(
            self.frame.selectExpr(*expressions), self.rows * copies, self.bytes * copies
        )


def materialize_with_size_and_metrics(
    frame: DataFrame, checkpoint_fn=checkpoint, **metrics: str
) -> tuple[SizedFrame, dict[str, Any]]:
    """Materialize ``frame``, computing its size and any additional ``metrics``."""
    fields = frame.schema.fields
    variable_width_cols = [
        f.name
        for f in fields
        if not isinstance(f.dataType, (NumericType, BooleanType, TimestampType))
    ]
    length_exprs = [
        f"coalesce(octet_length(CAST(`{name}` AS string)), 0)"
        for name in variable_width_cols
    ]
    row_bytes_expr = " + ".join([f"{8 * len(fields) + 8}L", *length_exprs])
    materialized, stats = materialize_with_metrics(
        frame,
        checkpoint_fn,
        row_count="count(*)",
        byte_count=f"coalesce(sum({row_bytes_expr}), 0)",
        **metrics,
    )
    return SizedFrame(materialized, stats["row_count"], stats["byte_count"]), stats


def materialize_with_size(frame: DataFrame, checkpoint_fn=checkpoint) -> SizedFrame:
    """Materialize ``frame`` and measure its size."""
    return materialize_with_size_and_metrics(frame, checkpoint_fn)[0]


def with_unknown_size(frame: DataFrame) -> SizedFrame:
    """Wrap ``frame`` with maximum size bounds so that it is never broadcast."""
    return SizedFrame(frame, sys.maxsize, sys.maxsize)


def lookup(frame: DataFrame) -> DataFrame:
    """Materialize and hint the smaller side of a join whose other side may have skewed keys."""
    return materialize_with_size(frame).joinable
