"""Write a stream to a `BatchStore`, committing each micro-batch exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from dunlin.sources.batch_store import BatchStore, Changes


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. Without a `poll_interval` (e.g. "1 minute"), the stream processes available data and stops."""

    files_per_batch: int = 1000
    poll_interval: str | None = None


def run_stream(
    stream_df: DataFrame,
    store: BatchStore,
    compute_changes: Callable[[DataFrame], Changes],
    trigger_config: TriggerConfig,
    mode: str = "append",
    after_batch: Callable[[BatchStore], object] | None = None,
) -> None:
    """Commit each micro-batch's changes. The checkpoint is kept in the store's folder, so both resume in sync."""

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.stream_position():
            store.commit(compute_changes(batch_df), batch_id)
        else:
            # Replayed batch: the store committed it before a restart, but Spark did not. Run it to advance Spark's state.
            batch_df.write.format("noop").mode("overwrite").save()
        if after_batch:
            after_batch(store)

    trigger = (
        {"processingTime": trigger_config.poll_interval}
        if trigger_config.poll_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", (store.folder / "_checkpoint").path
    )
    query = writer.foreachBatch(commit_batch).trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if store.batches() == 0:
        store.commit(
            compute_changes(
                stream_df.sparkSession.createDataFrame([], stream_df.schema)
            )
        )
