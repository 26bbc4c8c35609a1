"""Run checkpointed streaming jobs and backfill them from stored tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelake.sources.files import Folder
from quotelake.sources.logs import Log
from quotelake.sources.scratch import Scratch, short_lived
from quotelake.sources.store import Store

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class StreamJob:
    """A job that passes each micro-batch's new or updated rows to `handle` and resumes from its checkpoint.

    Adaptive query execution can't tune an aggregation's state partitions, and each one writes a few files
    per micro-batch. Stateful jobs therefore set `state_partitions`, which is fixed on the first run.
    """

    store: Store
    name: str
    stream: DataFrame
    handle: Callable[[DataFrame, int], None]
    state_partitions: int | None = None

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger `interval` such as "5 seconds", or `availableNow` if omitted."""
        writer = (
            self.stream.writeStream.outputMode("update")
            .option(
                "checkpointLocation", f"{self.store.location}/_progress/{self.name}"
            )
            .foreachBatch(self._run_batch)
            .trigger(
                **{"processingTime": interval} if interval else {"availableNow": True}
            )
        )
        if self.state_partitions is None:
            return writer.start()
        # A query copies the session config on start, so the original value can be restored afterwards.
        conf = self.stream.sparkSession.conf
        original_partitions = conf.get(_SHUFFLE_PARTITIONS)
        conf.set(_SHUFFLE_PARTITIONS, self.state_partitions)
        try:
            return writer.start()
        finally:
            conf.set(_SHUFFLE_PARTITIONS, original_partitions)

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start().awaitTermination()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived(self.store.spark):
            self.handle(batch_df, batch_id)


def append_batch(log: Log, batch_df: DataFrame, batch_id: int) -> None:
    """Append a micro-batch exactly once to a table whose key starts with `batch_id`."""
    log.append_new(
        batch_df.selectExpr(f"{batch_id}L AS batch_id", "*"), (batch_id, batch_id)
    )


def backfill(
    job_factory: Callable[..., StreamJob],
    store: Store,
    *tables: DataFrame,
    deliveries: int = 3,
) -> None:
    """Replay stored tables unchanged through a streaming job, ordered by their first column (an id).

    `job_factory` receives the store and one stream per table. Each delivery runs as one micro-batch,
    after which the job stops. It is then rebuilt on the reopened store, so only persisted state survives.
    """
    spark = tables[0].sparkSession
    with Scratch(spark, "backfill") as scratch:
        source_dirs = [
            Folder(spark, f"{scratch.path}/{index}") for index in range(len(tables))
        ]
        streams = []
        for df, source_dir in zip(tables, source_dirs):
            _assign_delivery_numbers(df, deliveries).write.parquet(
                f"{source_dir.path}/waiting", partitionBy="delivery"
            )
            source_dir.make("arrived")
            reader = spark.readStream.schema(df.schema).option(
                "recursiveFileLookup", True
            )
            streams.append(reader.parquet(f"{source_dir.path}/arrived"))
        for delivery in range(deliveries):
            for source_dir in source_dirs:
                if source_dir.has(f"waiting/delivery={delivery}"):
                    source_dir.rename(
                        f"waiting/delivery={delivery}", f"arrived/{delivery}"
                    )
            job_factory(Store(spark, store.location), *streams).catch_up()


def _assign_delivery_numbers(df: DataFrame, deliveries: int) -> DataFrame:
    """Add a `delivery` column that buckets rows into id ranges with roughly equal row counts."""
    id_col = df.columns[0]
    quantiles = [(delivery + 1) / deliveries for delivery in range(deliveries)]
    upper_bounds = df.agg(F.percentile_approx(id_col, quantiles, 100)).first()[0] or []
    indicator_exprs = [
        "0",
        *(f"CAST({id_col} > {bound}L AS INT)" for bound in upper_bounds[:-1]),
    ]
    return df.withColumn("delivery", F.expr(" + ".join(indicator_exprs)))
