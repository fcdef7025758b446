"""Run streaming queries with exactly-once micro-batch semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gaugecast.plans.workspace import Workspace
from gaugecast.session import cached, with_default_conf
from gaugecast.sources.inputs import stream_input

# State is unbounded without a watermark, so use RocksDB to keep it on disk rather than on the executor heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. Without an ``interval`` (e.g. "1 minute"), the query processes available data and stops."""

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def read_input_stream(
    ws: Workspace, name: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Read an input table as a streaming DataFrame."""
    return stream_input(ws.spark, ws.input_dir, name, trigger_config.files_per_batch)


def run_stream(
    ws: Workspace,
    name: str,
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, str], object],
    trigger_config: TriggerConfig = AVAILABLE_NOW,
    stateful: bool = False,
) -> None:
    """Call ``batch_handler`` with each micro-batch and its idempotency tag, blocking until the query terminates.

    On restart, Spark retries the unfinished batch with the same batch ID, and therefore the same tag, so tables
    skip any writes that were already committed.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not stateful:
            batch_handler(batch, f"{name}-{batch_id}")
            return
        with cached(batch):
            # State is committed only as the batch is consumed, so consume it fully even if every write is skipped.
            if batch.count():
                batch_handler(batch, f"{name}-{batch_id}")

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    # A single-batch run never reuses its state stores, so unload them on commit.
    unload_conf = (
        {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}
        if trigger_config == AVAILABLE_NOW
        else {}
    )
    with with_default_conf(
        ws.spark, _STATE_STORE_CONF | unload_conf if stateful else {}
    ):
        query = writer.start(checkpointLocation=f"{ws.output_dir}/checkpoints/{name}")
    query.awaitTermination()
