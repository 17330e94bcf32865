"""Apply a Python generator to the rows of each partition, for file formats Spark does not support."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[dict]], Iterable[dict]],
    schema: StructType | str,
    batch_rows: int,
) -> DataFrame:
    """Stream each partition through ``func``, converting from and to Arrow ``batch_rows`` rows at a time.

    Rows are dictionaries. Output keys not in ``schema`` are ignored, and missing keys become null.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, batch_rows)
            for batch in batches
            for start in range(0, len(batch), batch_rows)
        )
        results = iter(func(row for chunk in chunks for row in chunk.to_pylist()))
        while rows := list(islice(results, batch_rows)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return df.mapInArrow(process_partition, schema)
