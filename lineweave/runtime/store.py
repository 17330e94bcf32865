"""A job's output store, with atomic commits across multiple tables and file sets.

A run writes Parquet tables and files under a new ``run-*`` folder and then adds one small commit
file that points to the current data. An interrupted run leaves no commit, so readers keep
seeing the previous state and the job can safely be rerun. Nothing is overwritten or deleted.
A store supports only one writer at a time.
"""

from __future__ import annotations

import copy
import json
import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lineweave.runtime.checkpoints import (
    TABLE_CODEC,
    checkpoint,
    checkpoint_columnar,
    lookup,
    materialize_with_size_and_metrics,
    materialize_with_metrics,
    materialize_with_size,
)
from lineweave.runtime.files import Folder
from lineweave.runtime.parallel import deduplicate_and_sort, range_partition_and_group

MAX_BUCKETS = 1024


def _get_commit_path(version: int) -> str:
    return f"_commits/{version:08d}.json"


def _parse_bucket_id(part: str) -> int:
    return int(part.rpartition("=")[2])


def _read(
    store: Store, metadata: dict, buckets: Collection[int] | None = None
) -> DataFrame:
    paths = [
        f"{store.root}/{part}"
        for part in metadata["parts"]
        if buckets is None or _parse_bucket_id(part) in buckets
    ]
    return store.spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
        *paths
    )


class _StagedChange:
    """Materialized incoming rows for a table keyed by ``keys``, and the buckets they affect."""

    def __init__(
        self, df: DataFrame, keys: Sequence[str], bucket: str, checkpoint_fn=checkpoint
    ):
        staged, metrics = materialize_with_size_and_metrics(
            df, checkpoint_fn, buckets=f"collect_set({bucket})"
        )
        self.rows = staged.frame
        self.buckets = set(metrics["buckets"])
        # Wrap the keys in a struct for null-safe comparison.
        self._key = F.struct(*keys)
        keys_df = self.rows.select(self._key.alias("changed_key"))
        self._changed = (
            keys_df.hint("broadcast") if staged.is_small else lookup(keys_df.distinct())
        )

    def against(self, stored_df: DataFrame, how: str) -> DataFrame:
        """Semi-join or anti-join stored rows against the changed keys."""
        return stored_df.join(self._changed, self._key == F.col("changed_key"), how)


class Store:
    """The committed tables and file sets under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.uri
        self.version = self._latest_version()
        self._state = {"tables": {}, "folders": {}, "marks": {}}
        if self.version:
            self._state = json.loads(self._folder.read(_get_commit_path(self.version)))

    def _latest_version(self) -> int:
        limit = 1
        while self._folder.exists(_get_commit_path(limit)):
            limit *= 2
        return bisect_left(
            range(1, limit),
            True,
            key=lambda version: not self._folder.exists(_get_commit_path(version)),
        )

    def has(self, table: str) -> bool:
        """Return whether the named table has been committed."""
        return table in self._state["tables"]

    def read(self, table: str, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the current version of a table, or only the given ``buckets`` of a bucketed table."""
        return _read(self, self._state["tables"][table], buckets)

    def with_stored(self, table: str, df: DataFrame) -> DataFrame:
        """Union ``df`` with the rows of an upserted table that match its keys, keeping only the columns of ``df``."""
        if not self.has(table):
            return df
        metadata = self._state["tables"][table]
        change = _StagedChange(df, metadata["keys"], metadata["bucket"])
        return change.rows.union(
            change.against(self.read(table, change.buckets), "left_semi").select(
                *df.columns
            )
        )

    def unseen(self, table: str, df: DataFrame, buckets: Collection[int]) -> DataFrame:
        """Return the distinct rows of ``df`` not yet in the table's given buckets, compared on the columns of ``df``."""
        if not self.has(table):
            return deduplicate_and_sort(checkpoint_columnar(df))
        incoming = materialize_with_size(df, checkpoint_columnar).select(
            "struct(*) AS whole", "false AS is_stored"
        )
        stored_df = self.read(table, buckets).selectExpr(
            f"struct({', '.join(df.columns)}) AS whole", "true AS is_stored"
        )
        if incoming.has_few_keys:
            hashes_df = incoming.keys("xxhash64(whole) AS key_hash")
            stored_df = stored_df.join(
                hashes_df, F.expr("xxhash64(whole) = key_hash"), "left_semi"
            )
        merged_df = range_partition_and_group(
            stored_df.union(incoming.frame), "whole"
        ).agg(F.expr("any(is_stored) AS is_stored"))
        return (
            merged_df.where("NOT is_stored")
            .sortWithinPartitions("whole")
            .selectExpr("whole.*")
        )

    def location(self, name: str) -> str:
        """Return the folder containing the current version of a file set."""
        return f"{self.root}/{self._state['folders'][name]}"

    def contents(self) -> dict[str, list[str]]:
        """Return the current folders of each table and file set."""
        parts = {
            name: metadata["parts"] for name, metadata in self._state["tables"].items()
        }
        parts |= {name: [folder] for name, folder in self._state["folders"].items()}
        return {
            name: [f"{self.root}/{part}" for part in parts[name]]
            for name in sorted(parts)
        }

    def mark(self, name: str, default=None):
        """Return a metadata value committed with the data, such as a stream's last batch ID."""
        return self._state["marks"].get(name, default)

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Stage changes and publish them atomically when the block exits without an error."""
        version = self.version + 1
        state = copy.deepcopy(self._state)
        yield Commit(self, f"run-{version:08d}-{uuid.uuid4().hex[:8]}", state)
        self._folder.create(_get_commit_path(version), json.dumps(state))
        self.version, self._state = version, state


class Commit:
    """The staged changes of one run. Replacing or appending returns the written rows, read back from storage."""

    def __init__(self, store: Store, run_folder: str, state: dict):
        self.store = store
        self._run = run_folder
        self._state = state

    def folder(self, name: str) -> str:
        """Register and return a new folder path that will replace the file set ``name``."""
        self._state["folders"][name] = f"{self._run}/{name}"
        return f"{self.store.root}/{self._run}/{name}"

    def mark(self, name: str, value) -> None:
        """Record a JSON-serializable value in the commit metadata."""
        self._state["marks"][name] = value

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df``."""
        return self._write(table, df, [])

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table, creating the table if it does not exist."""
        return self._write(table, df, self._parts(table))

    def append_to_buckets(self, table: str, df: DataFrame, bucket: str) -> DataFrame:
        """Append ``df`` to a table partitioned into buckets that can be read independently.

        ``bucket`` is a SQL expression for a row's bucket ID. Keep the bucket count small enough for a folder listing.
        """
        return self._write_buckets(table, df, self._parts(table), bucket)

    def upsert(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        together: str | None = None,
        buckets: int | None = None,
    ) -> None:
        """Upsert ``df``, replacing all stored rows with the same ``keys``. Key matching is null-safe.

        The table is partitioned into buckets, and only affected buckets are rewritten. ``together`` is a SQL
        expression over the keys that co-locates rows likely to change together, such as those of one resource.
        The first upsert fixes that expression and the number of ``buckets``, which defaults to one per core.
        """
        metadata = self._state["tables"].get(table, {})
        bucket = self._bucket(metadata, keys, together, buckets)
        unchanged_parts = []
        if metadata:
            df, unchanged_parts = self._applied(
                _StagedChange(df, keys, bucket), metadata
            )
        self._write_buckets(table, df, unchanged_parts, bucket)
        self._state["tables"][table] |= {"keys": list(keys), "bucket": bucket}

    def upsert_distinct(self, table: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Like :meth:`upsert`, but also remove duplicate rows. One shuffle both deduplicates and buckets them."""
        metadata = self._state["tables"].get(table, {})
        bucket = self._bucket(metadata, keys, None)
        change = _StagedChange(df, keys, bucket, checkpoint_columnar)
        df, unchanged_parts = (
            self._applied(change, metadata) if metadata else (change.rows, [])
        )
        bucketed_df = deduplicate_and_sort(
            df.selectExpr("*", f"{bucket} AS bucket"), "bucket"
        )
        self._write_placed(table, bucketed_df, unchanged_parts)
        self._state["tables"][table] |= {"keys": list(keys), "bucket": bucket}

    def _applied(
        self, change: _StagedChange, metadata: dict
    ) -> tuple[DataFrame, list[str]]:
        """Return the rows of the affected buckets after applying ``change``, and the paths of the unchanged parts."""
        affected = change.buckets if "bucket" in metadata else None
        unchanged_parts = [
            part
            for part in metadata["parts"]
            if affected is not None and _parse_bucket_id(part) not in affected
        ]
        return (
            change.rows.unionByName(
                change.against(_read(self.store, metadata, affected), "left_anti")
            ),
            unchanged_parts,
        )

    def merge(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        agg_expr: str,
        together: str | None = None,
    ) -> None:
        """Merge ``df`` into a table with one row per key, bucketed as in :meth:`upsert`.

        ``agg_expr`` is a SQL aggregate over a key's rows, including the existing row flagged by ``is_stored``, and
        returns a struct of all non-key columns. Affected buckets are shuffled once, in write order.
        """
        metadata = self._state["tables"].get(table, {})
        bucket = self._bucket(metadata, keys, together)
        unchanged_parts = []
        staged_df, metrics = materialize_with_metrics(
            df, checkpoint_columnar, buckets=f"collect_set({bucket})"
        )
        candidates_df = staged_df.selectExpr("*", "false AS is_stored")
        if metadata:
            affected = set(metrics["buckets"]) if "bucket" in metadata else None
            unchanged_parts = [
                part
                for part in metadata["parts"]
                if affected is not None and _parse_bucket_id(part) not in affected
            ]
            candidates_df = candidates_df.unionByName(
                _read(self.store, metadata, affected).selectExpr(
                    "*", "true AS is_stored"
                )
            )
        groups = range_partition_and_group(
            candidates_df.selectExpr("*", f"{bucket} AS bucket"), "bucket", *keys
        )
        merged_df = groups.agg(F.expr(f"{agg_expr} AS merged")).select(
            *keys, "merged.*", "bucket"
        )
        self._write_placed(table, merged_df, unchanged_parts)
        self._state["tables"][table] |= {"keys": list(keys), "bucket": bucket}

    def _bucket(
        self,
        metadata: dict,
        keys: Sequence[str],
        together: str | None,
        buckets: int | None = None,
    ) -> str:
        num_buckets = buckets or min(
            self.store.spark.sparkContext.defaultParallelism, MAX_BUCKETS
        )
        return metadata.get(
            "bucket", f"pmod(xxhash64({together or ', '.join(keys)}), {num_buckets})"
        )

    def read(self, table: str) -> DataFrame:
        """Read a table, including the changes staged in this commit."""
        return _read(self.store, self._state["tables"][table])

    def _parts(self, table: str) -> list[str]:
        return self._state["tables"].get(table, {}).get("parts", [])

    def _new_folder(self, table: str) -> str:
        return f"{self._run}/{table}-{uuid.uuid4().hex[:8]}"

    def _write(self, table: str, df: DataFrame, parts: list[str]) -> DataFrame:
        folder = self._new_folder(table)
        df.write.parquet(f"{self.store.root}/{folder}", compression=TABLE_CODEC)
        return self._point(table, df, parts, [folder])

    def _write_buckets(
        self, table: str, df: DataFrame, parts: list[str], bucket: str
    ) -> DataFrame:
        return self._write_placed(
            table,
            df.selectExpr("*", f"{bucket} AS bucket").hint("rebalance", "bucket"),
            parts,
        )

    def _write_placed(self, table: str, df: DataFrame, parts: list[str]) -> DataFrame:
        """Write a DataFrame that is already partitioned by its ``bucket`` column."""
        folder = self._new_folder(table)
        path = f"{self.store.root}/{folder}"
        _, metrics = materialize_with_metrics(
            df,
            lambda output_df: output_df.write.parquet(
                path, partitionBy="bucket", compression=TABLE_CODEC
            ),
            buckets="collect_set(bucket)",
        )
        new_parts = [f"{folder}/bucket={bucket_id}" for bucket_id in metrics["buckets"]]
        return self._point(table, df.drop("bucket"), parts, new_parts)

    def _point(
        self,
        table: str,
        df: DataFrame,
        unchanged_parts: list[str],
        new_parts: list[str],
    ) -> DataFrame:
        self._state["tables"][table] = {
            "schema": df.schema.jsonValue(),
            "parts": unchanged_parts + new_parts,
        }
        return _read(self.store, self._state["tables"][table] | {"parts": new_parts})
