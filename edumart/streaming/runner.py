"""Start streaming queries that write each micro-batch to stored tables exactly once.

No query sets a watermark: views count however late they arrive, so state can never be evicted. State that
grows with the number of views is therefore kept in stored tables, where batch jobs can pre-aggregate duplicates
before a shuffle and salt hot keys. The state store allows neither.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from edumart.operators.frames import union_with_label
from edumart.storage.scratch import create_scratch_folder
from edumart.storage.versions import Load


@dataclass(frozen=True)
class StreamRun:
    """The checkpoint location and trigger interval of a streaming query.

    `every` is the trigger interval, such as "1 hour". If unset, the query processes all available data and stops.
    Restarting with the same `checkpoint` resumes the query.
    """

    checkpoint: str
    every: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> "StreamRun":
        """Create a one-off run with a new checkpoint in the cluster's shared scratch space."""
        return cls(create_scratch_folder(spark).path)

    def start(
        self, stream: DataFrame, batch_handler: Callable[[DataFrame, Load], None]
    ) -> StreamingQuery:
        """Call `batch_handler` on every micro-batch, with a `Load` that is stable across replays of that batch."""
        spark_context = stream.sparkSession.sparkContext

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # The query ID is stored in the checkpoint, so it changes exactly when batch IDs reset.
            query_id = spark_context.getLocalProperty("sql.streaming.queryId")
            batch_handler(batch, Load(f"stream:{query_id}", batch_id))

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=str(self.checkpoint))

    def start_together(
        self, streams: Sequence[DataFrame], batch_handler: Callable[..., None]
    ) -> StreamingQuery:
        """Read several streams in one query. `batch_handler` receives one batch per stream, then the `Load`."""

        def select_stream_rows(batch: DataFrame, index: int) -> DataFrame:
            return batch.filter(F.col("_stream") == index).select(
                streams[index].columns
            )

        return self.start(
            union_with_label("_stream", dict(enumerate(streams))),
            lambda batch, load: batch_handler(
                *(select_stream_rows(batch, index) for index in range(len(streams))),
                load,
            ),
        )
