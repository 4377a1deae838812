"""Persistent, idempotent trip-state table.

The table keeps one current row per trip plus a ledger of merged
coordinates. A merge first drops coordinates already in the ledger, so
re-merging any subset of merged records changes nothing, and arrival order
does not matter because the winner is the event with the highest
(event_time, partition, offset). Each merge writes a new version folder (ledger
part first, then state) and never rewrites the version it read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelog.sources.log import COORDINATE

STATE_COLUMNS = ["trip_id", "last_event_type", "zone", "driver_id", "fare", "last_event_time",
                 "first_event_time", "events"]


class TripStateTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _versions(self) -> list[int]:
        jvm = self.spark._jvm
        conf = self.spark._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(f"{self.path}/state")
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(
                    f"{self.path}/state/{name}/_SUCCESS")):
                out.append(int(name[2:]))
        return sorted(out)

    def _full(self) -> DataFrame | None:
        v = self._versions()
        if not v:
            return None
        return self.spark.read.parquet(f"{self.path}/state/v={v[-1]}")

    def read(self) -> DataFrame:
        full = self._full()
        if full is None:
            raise FileNotFoundError(f"no trip state under {self.path}")
        return full.select(*STATE_COLUMNS)

    def merge(self, events: DataFrame) -> int:
        """Merge valid trip events; returns the number of new coordinates.

        The new events are written once, as the next ledger version, and the
        state is computed from those files: a durable cut of the lineage in
        the shared folder instead of an executor cache, so a lost executor
        costs a re-read, not a recomputation of the whole batch.
        """
        events = events.select("topic", "partition", "offset", "trip_id", "event_type", "zone",
                               "driver_id", "fare", "event_time").dropDuplicates(COORDINATE)
        ledger_path = f"{self.path}/ledger"
        versions = self._versions()
        if versions:
            # Only committed versions: an orphan ledger version left by a
            # crash is neither read nor in the way of its overwrite.
            ledger = (self.spark.read.option("basePath", ledger_path)
                      .parquet(*[f"{ledger_path}/v={v}" for v in versions]).select(*COORDINATE))
            events = events.join(ledger, COORDINATE, "left_anti")
        nxt = (versions[-1] + 1) if versions else 1
        # Ledger first, then state: a crash in between leaves a ledger version
        # that readers ignore until its state version is complete (and the
        # next merge overwrites it).
        events.write.mode("overwrite").parquet(f"{ledger_path}/v={nxt}")
        events = self.spark.read.parquet(f"{ledger_path}/v={nxt}")
        new = events.count()
        if new == 0:
            return 0
        win = F.struct("event_time", "partition", "offset")
        fresh = events.groupBy("trip_id").agg(
            F.max_by(F.struct(F.col("event_type").alias("last_event_type"), "zone", "driver_id",
                              "fare", F.col("event_time").alias("last_event_time"),
                              F.col("partition").alias("_p"), F.col("offset").alias("_o")), win)
            .alias("s"),
            F.min("event_time").alias("first_event_time"), F.count(F.lit(1)).alias("events"))
        fresh = fresh.select("trip_id", "s.*", "first_event_time", "events")
        old = self._full()
        combined = fresh if old is None else old.unionByName(fresh)
        rank = F.struct("last_event_time", "_p", "_o")
        merged = combined.groupBy("trip_id").agg(
            F.max_by(F.struct("last_event_type", "zone", "driver_id", "fare", "last_event_time",
                              "_p", "_o"), rank).alias("s"),
            F.min("first_event_time").alias("first_event_time"),
            F.sum("events").cast("bigint").alias("events"))
        merged.select("trip_id", "s.*", "first_event_time", "events").write.mode(
            "overwrite").parquet(f"{self.path}/state/v={nxt}")
        return new
