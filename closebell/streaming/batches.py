"""Apply each micro-batch of a stream to a store exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from closebell.sinks.store import Changes, Store


def start_stream(
    store: Store,
    name: str,
    stream: DataFrame,
    apply_batch: Callable[[Store, Changes, DataFrame], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that atomically commits the writes staged by `apply_batch` along with the batch ID.

    Spark may replay the last batch after a restart; the committed batch ID makes the replay idempotent.
    The checkpoint is kept inside the store so that the two stay together.
    With a `trigger_interval` such as "1 minute", the query keeps running. Without one, it stops after
    processing all available data. Concurrent streams each need their own `Store` instance.
    """
    progress_key = f"stream:{name}"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        store.refresh()
        if store.mark(progress_key) == batch_id:
            # A replayed batch must still be evaluated, or Spark's state store would miss it.
            batch.write.format("noop").mode("append").save()
            return
        with store.changes() as changes:
            apply_batch(store, changes, batch)
            changes.mark(progress_key, batch_id)

    writer = stream.writeStream.foreachBatch(commit_batch).outputMode(output_mode)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", store.folder.path(f"_streams/{name}")
    ).start()
