"""Deduplicate streams that are skewed by heavily duplicated rows."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Keep only the first occurrence of each row.

    Unlike in batch queries, Spark does no map-side deduplication for streams, so every duplicate of
    a row would be shuffled to the same task. Deduplicating each Arrow batch first limits that skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()
