"""Helpers for normalizing input documents and processing their text in Arrow batches."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lineweave.runtime.checkpoints import SizedFrame

BATCH_BYTES = 1 << 20
# The JVM and the Python worker each hold several off-heap copies of a transferred batch.
ARROW_BATCH_BYTES = 8 << 20
# The text hash distinguishes different rows that share an ID.
ROW_KEY = ["doc_id", "text_key"]

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_DOC_ID_EXPR = "CAST(doc_id AS bigint) AS doc_id"
_TEXT_EXPR = "coalesce(CAST(text AS string), '')"
_TEXT_KEY_EXPR = f"hash({_TEXT_EXPR}) AS text_key"

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterable[dict]]


def texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_key`` and ``text``, dropping rows with a null ID and treating null text as empty."""
    return docs.where("doc_id IS NOT NULL").selectExpr(
        _DOC_ID_EXPR, _TEXT_KEY_EXPR, f"{_TEXT_EXPR} AS text"
    )


def join_on_row_key(docs: DataFrame, results: SizedFrame, how: str) -> DataFrame:
    """Join documents to ``results`` on ``ROW_KEY``, nesting the original columns in the ``document`` struct."""
    keyed_docs = docs.where("doc_id IS NOT NULL").selectExpr(
        "struct(*) AS document", _DOC_ID_EXPR, _TEXT_KEY_EXPR
    )
    return keyed_docs.join(results.joinable, ROW_KEY, how)


def map_batches(df: DataFrame, function: BatchFunction, schema: str) -> DataFrame:
    """Stream each partition through ``function``, which yields dicts mapping column names to values."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in function(batches)
        )

    return df.mapInArrow(process_partition, spark_schema)


def map_texts(
    df: DataFrame, function: BatchFunction, schema: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Run :func:`map_batches` with ``text`` as UTF-8 bytes, in batches of at most ``batch_bytes`` plus one text.

    Sets the session's Arrow batch size limit to ``ARROW_BATCH_BYTES`` if it is not already configured.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, ARROW_BATCH_BYTES)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy()
            starts = np.unique(
                (np.cumsum(sizes) - sizes) // batch_bytes, return_index=True
            )[1]
            for start, num_rows in zip(starts, np.diff(starts, append=len(batch))):
                yield batch.slice(start, num_rows)

    encoded_df = df.withColumn("text", df["text"].cast("binary"))
    return map_batches(
        encoded_df, lambda batches: function(split_batches(batches)), schema
    )


def get_row_keys(
    batch: pa.RecordBatch, indices: Iterable[int] | None = None
) -> dict[str, pa.Array]:
    """Return the ``ROW_KEY`` columns of a batch, optionally only for the rows at ``indices``."""
    return {
        name: (
            batch[name]
            if indices is None
            else batch[name].take(pa.array(indices, pa.int64()))
        )
        for name in ROW_KEY
    }


class _PickleByValue:
    """Serializes a value together with its class definition, and unpickles as the original value."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object from this package to executors that may not have the package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(value))
