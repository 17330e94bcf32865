"""Read folders into DataFrames with one row per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineweave.functions.documents import utf8_text
from lineweave.functions.text import first_segment, last_segment, parent_path
from lineweave.runtime.checkpoints import checkpoint, lookup
from lineweave.runtime.files import Folder
from lineweave.runtime.skew import with_row_number

# Larger files are not loaded into a row if the reader can open them directly from storage.
LOADED_BYTES = 4 << 20


def read_file_tree(
    spark: SparkSession, folder: str | None, pattern: str = "*"
) -> DataFrame:
    """Read files recursively as ``file_path`` (relative), ``modified_at``, ``location``, ``size`` and ``content``.

    ``folder`` may also be a single file, or ``None`` for an empty DataFrame.
    """
    if folder is None:
        schema = "file_path string, modified_at timestamp, location string, size bigint, content binary"
        return spark.createDataFrame([], schema)
    root = Folder(spark, folder).uri.rstrip("/")
    files_df = spark.read.load(
        root, format="binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    rel_path = (
        f"coalesce(nullif(substr(path, {len(root) + 2}), ''), {last_segment('path')})"
    )
    return files_df.selectExpr(
        f"{rel_path} AS file_path",
        "modificationTime AS modified_at",
        "path AS location",
        "length AS size",
        "content",
    )


def read_workspace_files(
    spark: SparkSession,
    folder: str,
    pattern: str = "*",
    text: bool = False,
    in_place: bool = False,
) -> DataFrame:
    """Read a folder with one subfolder per workspace, numbering files by modification time and then path.

    Files directly in ``folder`` belong to the unnamed workspace. With ``text``, the content is
    decoded, and is null if it is not valid UTF-8. With ``in_place``, files larger than ``LOADED_BYTES``
    are not opened here and have a ``location`` instead of ``content``.
    """
    tree_df = read_file_tree(spark, folder, pattern)
    listing_df = checkpoint(tree_df.drop("content").withColumn("folder", F.lit(folder)))
    file_ids_df = with_row_number(
        listing_df, ["folder"], ["modified_at", "file_path"], "file_id"
    )
    files_df = tree_df.withColumn("location", F.lit(None).cast("string"))
    if in_place:
        large_files_df = listing_df.where(f"size > {LOADED_BYTES}").drop("folder")
        files_df = files_df.where(f"size <= {LOADED_BYTES}").unionByName(
            large_files_df, allowMissingColumns=True
        )
    return files_df.join(
        lookup(file_ids_df.select("file_path", "file_id")), "file_path"
    ).selectExpr(
        "file_id",
        f"IF(contains(file_path, '/'), {first_segment('file_path')}, '') AS workspace",
        f"{last_segment(parent_path('file_path'))} AS folder",
        f"{last_segment('file_path')} AS file_name",
        "modified_at",
        "location",
        "size",
        f"{utf8_text('content') if text else 'content'} AS content",
    )
