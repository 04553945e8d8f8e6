"""Streaming sinks that publish versioned tables with exactly-once semantics across restarts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tierfit.frames import create_report_df
from tierfit.sources.outputs import Output, Version

# A running stream expires its own older versions, but retains this many for in-flight readers.
VERSIONS_KEPT = 16

_QUERY_ID_KEY = "sql.streaming.queryId"

BatchUpdateFn = Callable[[DataFrame, Version | None, Version], None]
"""Callback that writes a micro-batch to the new version (the last argument), building on the previous version."""


def run_stream(
    writer: DataStreamWriter, output_dir: str, poll_seconds: int | None = None
) -> None:
    """Process all new data since the checkpoint in ``output_dir``. If ``poll_seconds`` is set, poll until stopped."""
    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def publish_updates(
    stream_df: DataFrame,
    output_dir: str,
    update_fn: BatchUpdateFn,
    poll_seconds: int | None = None,
) -> Version | None:
    """Publish one version per micro-batch and return the latest.

    Writes are idempotent: each version records its batch ID, so a batch replayed after a restart is not applied twice.
    """
    output = Output(stream_df.sparkSession, output_dir)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous = output.latest()
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(_QUERY_ID_KEY)
        if previous and previous.documents.get("stream_id") != query_id:
            raise RuntimeError(
                f"{output_dir} was written under another checkpoint; use a new folder"
            )
        if previous is None or previous.documents["batch_id"] < batch_id:
            with output.publish() as version:
                version.documents.update(stream_id=query_id, batch_id=batch_id)
                update_fn(batch_df, previous, version)
            output.expire_own(VERSIONS_KEPT)

    run_stream(
        stream_df.writeStream.foreachBatch(publish_batch), output_dir, poll_seconds
    )
    return output.latest()


def publish_totals(
    totals_df: DataFrame, output_dir: str, table: str, poll_seconds: int | None = None
) -> DataFrame:
    """Publish a full snapshot of a small streaming aggregate after each micro-batch and return the latest.

    The aggregation state is checkpointed by Spark, so a replayed batch publishes the same table again.
    """
    output = Output(totals_df.sparkSession, output_dir)

    def publish_snapshot(snapshot_df: DataFrame, _: int) -> None:
        with output.publish() as version:
            version.write(table, snapshot_df)
        output.expire_own(VERSIONS_KEPT)

    run_stream(
        totals_df.writeStream.outputMode("complete").foreachBatch(publish_snapshot),
        output_dir,
        poll_seconds,
    )
    latest_version = output.latest()
    return (
        latest_version.read(table)
        if latest_version
        else create_report_df(totals_df.sparkSession, [], totals_df.schema)
    )
