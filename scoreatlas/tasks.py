"""Helpers for running Python code on Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_ROWS = 4096


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string (``name type, ...``) to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def batch_udf(func: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that evaluates each row only once.

    The UDF is marked nondeterministic. Otherwise the optimiser copies it into filters that it pushes
    down or infers from an ``explode``, and so evaluates it twice.
    """
    return F.arrow_udf(func, return_type).asNondeterministic()


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of dictionaries, transferred in Arrow batches.

    Intended for tables of files, archive members or tiles, never for record-level data. Keys not in
    ``schema`` are ignored, and missing keys become null.
    """
    arrow_schema = ddl_to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(
            func(row for batch in batches for row in batch.to_pylist()), _BATCH_ROWS
        ):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return df.mapInArrow(map_partition, schema)
