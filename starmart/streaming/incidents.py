"""Streaming count of distinct malfunction reports per code and service date.

Re-sent reports repeat an ``incident_id``; ``dropDuplicates`` on it keeps the
ids seen in the stream's state store, without a watermark, so a re-send is
dropped however late it arrives. The per-(code, date) counts are a streaming
aggregation in update mode: each micro-batch emits the groups it changed with
their full current values, and ``foreachBatch`` appends them as a segment
tagged with the batch id. A group's current value is the one of the latest
batch that changed it; replayed batches are counted once, and the checkpoint
makes a restart resume where the last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.sources.transit import SCHEMAS
from starmart.sources.warehouse import Warehouse

GROUP = ["malfunction_id", "service_date"]


class IncidentCounts:
    def __init__(self, spark: SparkSession, root: str, compact_every: int = 50):
        self.spark = spark
        self.compact_every = compact_every
        self.wh = Warehouse(spark, root)

    def _apply(self, changed: DataFrame, batch_id: int) -> None:
        if self.wh.committed_batch("incident_counts", batch_id):
            return
        self.wh.write_table(
            changed.withColumn("_batch", F.lit(batch_id)), "incident_counts", append=True, batch_id=batch_id
        )
        if (batch_id + 1) % self.compact_every == 0:
            self.wh.write_table(self._latest(), "incident_counts")

    def _latest(self) -> DataFrame:
        """Each group as the last batch that changed it left it."""
        segs = self.wh.read_table("incident_counts")
        latest = segs.groupBy(*GROUP).agg(F.max("_batch").alias("_batch"))
        return segs.join(latest, [*GROUP, "_batch"], "left_semi")

    def start(self, incidents_path: str, checkpoint: str, available_now: bool = True,
              max_files_per_trigger: int | None = None) -> StreamingQuery:
        reader = self.spark.readStream.schema(SCHEMAS["incident_log"])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        reports = reader.parquet(incidents_path).dropDuplicates(["incident_id"])
        counts = reports.groupBy(*GROUP).agg(
            F.count(F.lit(1)).alias("incidents"),
            F.sum(F.coalesce(F.col("delay_caused_minutes").cast("decimal(18,6)"), F.lit(0))).alias("delay_caused_minutes"),
        )
        writer = (
            counts.writeStream.outputMode("update")
            .foreachBatch(self._apply)
            .option("checkpointLocation", checkpoint)
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def current(self) -> DataFrame:
        return self._latest().select(
            F.col("malfunction_id").cast("int"),
            "service_date",
            F.col("incidents").cast("bigint"),
            F.col("delay_caused_minutes").cast("double"),
        )
