"""Running vectorised Python over the rows of a DataFrame, with bounded memory."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from revscore.session import work_root

ROWS_PER_STEP = 1000


def stream_columns(rows: DataFrame, schema: str | StructType,
                   process: Callable[[Iterator[Sequence[pa.Array]]], Iterable[Sequence]]) -> DataFrame:
    """Hand the rows of each task to ``process``, ``ROWS_PER_STEP`` at a time.

    ``process`` runs once per task. It gets an iterator over steps, each with one
    Arrow array per column of ``rows``, and yields columns of ``schema`` (lists or
    arrays, of any common length) whenever it has some. So it may keep sums or
    wait for the end of a group.
    """
    fields = to_arrow_schema(StructType.fromDDL(schema) if isinstance(schema, str) else schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = (batch.slice(start, ROWS_PER_STEP).columns for batch in batches
                 for start in range(0, batch.num_rows, ROWS_PER_STEP))
        for columns in process(steps):
            yield pa.RecordBatch.from_arrays(
                [c if isinstance(c, pa.Array) and c.type == f.type else pa.array(c, f.type)
                 for c, f in zip(columns, fields, strict=True)],
                schema=fields)

    return rows.mapInArrow(run, schema)


def map_columns(rows: DataFrame, schema: str | StructType, make: Callable[[], Callable[..., Sequence]]
                ) -> DataFrame:
    """Apply a function of columns to the rows, ``ROWS_PER_STEP`` at a time.

    ``make()`` runs once per task and returns the function. It gets one Arrow
    array per column of ``rows`` and returns the columns of ``schema``.
    """
    def process(steps):
        function = make()
        for columns in steps:
            yield function(*columns)

    return stream_columns(rows, schema, process)


def texts(column: pa.Array) -> list[str]:
    """The strings of a column; a null is the empty text."""
    return [t or "" for t in column.to_pylist()]


def stored(rows: DataFrame) -> DataFrame:
    """Write ``rows`` as Parquet in the shared work folder and read them back.

    Cuts the lineage like a checkpoint, and later passes read only the columns they use.
    """
    path = f"{work_root(rows.sparkSession)}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
