"""Streams over landed weekly files.

New files under a landing folder are picked up by Spark's file source; the stream's
checkpoint records which files are committed, so a restart processes only files it
has not committed yet and no row is lost or written twice.

* ``stream_files`` appends the rows of new files, with ``file_date``, to a Parquet
  table through the file sink, whose commit log makes the append exactly-once.
* ``stream_pick_counts`` keeps a running count per ``(file_date, civ)`` in the
  stream's state and publishes each batch's updated counts; the published table is
  an append-only log keyed by batch id, and the current counts are the newest entry
  per key, so replaying a batch after a failure rewrites the same entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ladderlake.operators.dedup import latest_by_key
from ladderlake.sinks import land_partitioned


def land_files(dumps: DataFrame, landing: str) -> None:
    """Land dump rows unchanged, one folder per ``file_date``, for a stream to pick up."""
    land_partitioned(dumps, landing, "file_date")


def landed_schema(spark: SparkSession, landing: str) -> StructType:
    """The schema of a landing folder, read once from the files present.

    A file stream needs a fixed schema; ``file_date`` comes from the folder names.
    """
    return spark.read.parquet(landing).schema


def _file_stream(spark: SparkSession, landing: str, schema: StructType,
                 max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def stream_files(spark: SparkSession, landing: str, schema: StructType, sink: str,
                 checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Append every file not yet committed under ``landing`` to the table at ``sink``.

    Runs until all available files are processed (``availableNow``), then stops.
    """
    stream = _file_stream(spark, landing, schema, max_files_per_trigger)
    query = (stream.writeStream.format("parquet").option("path", sink)
             .option("checkpointLocation", checkpoint).partitionBy("file_date")
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()


def stream_pick_counts(spark: SparkSession, landing: str, schema: StructType, published: str,
                       checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Keep running civ pick counts per ``file_date`` and publish updates after each batch."""
    stream = _file_stream(spark, landing, schema, max_files_per_trigger)
    counts = stream.groupBy("file_date", "civ").agg(F.count(F.lit(1)).alias("picks"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(published))

    query = (counts.writeStream.outputMode("update").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def current_pick_counts(spark: SparkSession, published: str) -> DataFrame:
    """The newest published count per ``(file_date, civ)``."""
    log = spark.read.parquet(published)
    newest = latest_by_key(log.select("file_date", "civ", "picks", "batch_id"),
                           ["file_date", "civ"], ["batch_id"])
    return newest.select("file_date", "civ", "picks")
