"""Stream deduplication."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Nulls compare equal.

    On a stream, ``dropDuplicates`` shuffles all duplicates of a row to the task that holds its
    state, so a producer stuck in a retry loop would overload that task. Rows are therefore
    deduplicated locally first to limit the skew.
    """
    return deduplicate_within_arrow_batches(df).dropDuplicates()


def deduplicate_within_arrow_batches(df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch, without a shuffle and without state."""

    # A nested function is serialized by value, so executors do not need this package installed.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
