"""Exactly-once sinks for the streaming jobs.

Each sink writes to a directory under the job's ``output_dir`` and tracks its progress in
``checkpoints/``. Restarting a job with the same ``output_dir`` resumes from those checkpoints.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from hearthline.sources.keyed_table import KeyedTable
from hearthline.workspace import is_local

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Checkpoint changelogs instead of whole files, and skip the key lookups needed to count rows.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob:
    """Manages a job's streaming queries and their output tables.

    Args:
        spark: The Spark session.
        output_dir: A directory on shared storage.
        interval: The trigger interval, such as ``"1 minute"``. If omitted, the job processes all
            available input and then stops, which suits scheduled runs.
        state_partitions: The number of state store partitions. It cannot be changed after the first
            run, so size it for long-term key growth. Defaults to the session's number of shuffle
            partitions or, if a local session does not set that, its number of cores.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        interval: str | None = None,
        state_partitions: int | None = None,
    ):
        self.spark = spark
        self._state_partitions = state_partitions
        self.output_dir = output_dir
        self.queries: list[StreamingQuery] = []
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )
        self._readers: dict[str, Callable[[], DataFrame]] = {}

    def append(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append a stream to a Parquet table, whose commit log hides uncommitted batches."""
        table_path = f"{self.output_dir}/{name}"
        self._readers[name] = lambda: self.spark.read.schema(rows.schema).parquet(
            table_path
        )
        self._start(
            name,
            rows.writeStream.format("parquet")
            .partitionBy(*partition_by)
            .option("path", table_path),
        )

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        prepare: Callable[[DataFrame, KeyedTable, int], DataFrame] | None = None,
        schema: StructType | None = None,
    ) -> None:
        """Upsert the new and changed rows of a stream into a ``KeyedTable``.

        Args:
            name: The table's directory name.
            rows: The streaming DataFrame.
            keys: The table's key columns.
            prepare: Transforms a micro-batch into the rows to upsert, given the current table and
                the batch ID. It is called again if an uncommitted batch is replayed on restart.
            schema: The table's schema, if ``prepare`` changes the stream's schema.
        """
        table = KeyedTable(self.spark, f"{self.output_dir}/{name}", tuple(keys))

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            delivery = f"batch-{batch_id}"
            if table.has_delivery(delivery):
                # A replayed batch must still be evaluated, or its state would not be committed.
                batch_df.write.format("noop").mode("append").save()
            else:
                table.upsert(
                    prepare(batch_df, table, batch_id) if prepare else batch_df,
                    delivery,
                )

        def read() -> DataFrame:
            if table.exists():
                return table.read()
            return self.spark.createDataFrame([], schema or rows.schema)

        self._readers[name] = read
        self._start(
            name, rows.writeStream.outputMode("update").foreachBatch(write_batch)
        )

    def view(self, name: str, read: Callable[[], DataFrame]) -> None:
        """Register a named view over one of the job's tables."""
        self._readers[name] = read

    def wait(self) -> "StreamJob":
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        finally:
            self.stop()
        return self

    def stop(self) -> None:
        """Stop all queries."""
        for query in self.queries:
            query.stop()

    def read(self, name: str) -> DataFrame:
        """Read the committed rows of one of the job's tables."""
        return self._readers[name]()

    def state_on_disk(self) -> AbstractContextManager[None]:
        """Use RocksDB for queries started in this context, unless the session sets a state store.

        Because input may be arbitrarily late, state must retain every key and would outgrow the
        default state store, which lives on the executor heap.
        """
        return self._by_default(_ROCKSDB_STATE_STORE_CONF)

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        writer = writer.option(
            "checkpointLocation", f"{self.output_dir}/checkpoints/{name}"
        )
        if self._state_partitions:
            conf_context = self._with_settings(
                {_SHUFFLE_PARTITIONS_KEY: str(self._state_partitions)}
            )
        else:
            local_conf = {
                _SHUFFLE_PARTITIONS_KEY: str(self.spark.sparkContext.defaultParallelism)
            }
            conf_context = self._by_default(local_conf if is_local(self.spark) else {})
        with conf_context:
            self.queries.append(writer.trigger(**self._trigger).start())

    def _by_default(self, settings: Mapping[str, str]) -> AbstractContextManager[None]:
        """Temporarily apply the settings that the session has not already set."""
        conf = self.spark.conf
        return self._with_settings(
            {k: v for k, v in settings.items() if conf.get(k, None) is None}
        )

    @contextmanager
    def _with_settings(self, settings: Mapping[str, str]) -> Iterator[None]:
        """Temporarily override session settings. A query copies them when it starts."""
        original_settings = {key: self.spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            self.spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    self.spark.conf.unset(key)
                else:
                    self.spark.conf.set(key, value)
