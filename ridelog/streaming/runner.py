"""Running streams to completion and idempotent micro-batch sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

# Spark's built-in RocksDB state store keeps keyed stream state (dedup keys,
# window counts, timers) off the JVM heap and checkpoints only changes, so
# state can outgrow executor memory. A provider the cluster already set wins.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def use_rocksdb_state(spark: SparkSession) -> None:
    """Choose the RocksDB state store for new streams unless a provider is set."""
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        for k, v in STATE_STORE_CONF.items():
            spark.conf.set(k, v)


def run_available(stream: DataFrame, checkpoint: str,
                  batch_fn: Callable[[DataFrame, int], None] | None = None,
                  output_mode: str = "append", path: str | None = None, fmt: str = "parquet",
                  timeout: int | None = None, name: str | None = None) -> StreamingQuery:
    """Process everything available now, then stop.

    Either ``batch_fn`` (a ``foreachBatch`` function) or a file sink ``path``
    receives the output. Progress lives in ``checkpoint``; a rerun with the
    same checkpoint continues after the last committed micro-batch. It waits as long
    as the stream takes unless ``timeout`` (seconds) is given.
    """
    use_rocksdb_state(stream.sparkSession)
    w = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        w = w.queryName(name)
    if batch_fn is not None:
        w = w.foreachBatch(batch_fn)
    elif path is not None:
        w = w.format(fmt).option("path", path)
    else:
        raise ValueError("give batch_fn or path")
    q = w.trigger(availableNow=True).start()
    if timeout is None:
        q.awaitTermination()
    elif not q.awaitTermination(timeout):
        q.stop()
        raise TimeoutError(f"stream {name or q.id} did not finish in {timeout}s")
    if q.exception() is not None:
        raise q.exception()
    return q


def upsert_batches(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink that writes each micro-batch's updated rows under
    ``batch_id=<n>``; a retried batch overwrites its own folder only."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def read_upserted(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current rows of an upserted table: the latest batch's row per key."""
    df = spark.read.option("basePath", path).parquet(f"{path}/batch_id=*")
    cols = [c for c in df.columns if c not in keys and c != "batch_id"]
    latest = F.max_by(F.struct(*cols), F.col("batch_id"))
    return df.groupBy(*keys).agg(latest.alias("_r")).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])
