"""Run streaming queries that write to stored tables through ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from vanebook.sources.store import Warehouse


def run_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    checkpoint_name: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID, resuming from the named checkpoint.

    The query stops after processing the files available at startup, unless a ``trigger_interval``, such as
    ``"5 minutes"``, is set to keep polling for more. The last batch may be replayed after a restart.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Let the stream's own session coalesce a small cached batch into a few partitions, so it writes fewer files.
        batch_df.sparkSession.conf.set(
            "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
        )
        process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.foreachBatch(run_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    query = writer.option(
        "checkpointLocation", warehouse.path(f"_progress/{checkpoint_name}")
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
