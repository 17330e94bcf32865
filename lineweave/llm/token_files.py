"""Read and write a corpus as binary files of Simple-8b token ids, in ascending ``doc_id`` order.

A folder contains ``part-NNNNNN.s8b`` files and a Parquet ``manifest``. Each file is a sequence of independently
readable segments of whole documents. A segment consists of little-endian 64-bit words: ``MAGIC``,
the lengths of seven sections, and then those sections: the document ids, the document offsets
into the token ids, and the five arrays of :class:`~lineweave.llm.simple8b.PackedIds`.

The manifest lists every segment and is committed last. File writes are atomic and idempotent: a
retried task writes the same bytes under the same name.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from lineweave.llm.corpus import broadcast_object, map_batches, map_texts, texts
from lineweave.llm.simple8b import PackedIds
from lineweave.llm.summaries import with_partition_offset
from lineweave.llm.tokenizing import ENCODE_BATCH_BYTES, Encoder, ids_to_binary_array
from lineweave.runtime.files import Folder, open_task_input, open_task_output
from lineweave.runtime.parallel import repartition_for_compute, get_task_count

MAGIC = b"S8BIDS01"

_SECTION_COUNT = 2 + len(PackedIds._fields)
_MANIFEST_SCHEMA = "file string, byte_offset bigint, byte_length bigint, token_offset bigint, n_tokens bigint"


def _serialize_segment(
    doc_ids: np.ndarray, offsets: np.ndarray, token_ids: np.ndarray
) -> bytes:
    sections = [doc_ids, offsets, *PackedIds.of(token_ids)]
    lengths = np.array([len(section) for section in sections])
    return b"".join(
        [MAGIC, *(section.astype("<i8").tobytes() for section in (lengths, *sections))]
    )


def parse_segment(data: bytes) -> tuple[np.ndarray, np.ndarray, PackedIds]:
    """Parse a segment into its document ids, their token offsets, and the packed token ids."""
    words = np.frombuffer(data, "<i8", len(data) // 8)[1:]
    lengths = words[:_SECTION_COUNT]
    body = words[_SECTION_COUNT:]
    if (
        not data.startswith(MAGIC)
        or len(lengths) < _SECTION_COUNT
        or lengths.sum() != len(body)
    ):
        raise ValueError("not a whole segment of a token file")
    doc_ids, offsets, *packed = np.split(body, np.cumsum(lengths[:-1]))
    return doc_ids, offsets, PackedIds(*packed)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each text, append ``end_id`` and write the ids to a new ``folder`` accessible to all executors.

    A null or empty text is encoded as just ``end_id``. Every row is written, and rows with the same id are
    ordered by text. Each non-empty shuffle partition produces one file.
    Texts are never truncated, other columns are ignored, and empty input produces no token files.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    if target.exists():
        raise FileExistsError(target.uri)
    uri = target.uri
    encoder = broadcast_object(spark, Encoder(tokenizer_path))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        if (first_batch := next(batches, None)) is None:
            return
        file_name = f"part-{TaskContext.get().partitionId():06d}.s8b"
        token_offset = 0
        manifest_rows = []
        with open_task_output(uri, file_name) as file:
            for batch in chain([first_batch], batches):
                token_ids, offsets = encoder.value.encode(
                    batch["text"].to_pylist(), end_id
                )
                segment = _serialize_segment(
                    batch["doc_id"].to_numpy(), offsets, token_ids
                )
                manifest_rows.append(
                    (file_name, file.tell(), len(segment), token_offset, len(token_ids))
                )
                file.write(segment)
                token_offset += len(token_ids)
        yield dict(
            zip(
                ("file", "byte_offset", "byte_length", "token_offset", "n_tokens"),
                zip(*manifest_rows),
            )
        )

    df = (
        texts(docs).drop("text_key").repartitionByRange(get_task_count(spark), "doc_id")
    )
    manifest = map_texts(
        df.sortWithinPartitions("doc_id", "text"),
        write_partition,
        _MANIFEST_SCHEMA,
        ENCODE_BATCH_BYTES,
    )
    manifest.write.parquet(f"{uri}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers.
    """
    uri = Folder(spark, folder).uri

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for segment in (row for batch in batches for row in batch.to_pylist()):
            with open_task_input(uri, segment["file"]) as file:
                doc_ids, offsets, packed = parse_segment(
                    file.read_at(segment["byte_length"], segment["byte_offset"])
                )
            yield {
                "doc_id": doc_ids,
                "start": segment["earlier"] + segment["token_offset"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": ids_to_binary_array(packed.ids(0, int(offsets[-1])), offsets),
            }

    segments = with_partition_offset(
        spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{uri}/manifest"),
        "file",
        "n_tokens",
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_batches(
        repartition_for_compute(segments, "file", "byte_offset"), read_segments, schema
    )
