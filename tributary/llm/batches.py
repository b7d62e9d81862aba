"""Reading Arrow batches in pieces that keep a Python worker's memory small."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

ROWS = 500

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
SENT_ROWS = 1_000


def send_small_batches(spark: SparkSession) -> None:
    """Lowers the rows that Spark hands to Python at once to ``SENT_ROWS``.

    Spark's default of 10,000 suits short rows; with whole texts it holds tens of
    megabytes in the JVM and again in every Python worker.
    """
    if int(spark.conf.get(BATCH_ROWS)) > SENT_ROWS or int(spark.conf.get(BATCH_ROWS)) <= 0:
        spark.conf.set(BATCH_ROWS, str(SENT_ROWS))


def slices(batches: Iterable[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in order, at most ``rows`` at a time; no data is copied."""
    for batch in batches:
        for begin in range(0, batch.num_rows, rows):
            yield batch.slice(begin, rows)


def raw_texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes | None]:
    """A string column as UTF-8 bytes."""
    return batch.column(column).cast(pa.binary()).to_pylist()


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """A string column as text; null becomes the empty text."""
    return [t or "" for t in batch.column(column).to_pylist()]
