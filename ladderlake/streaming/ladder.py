"""A live ladder: standings that follow page responses as they arrive.

Every batch of responses is validated whole, as in a batch load. The newest standing that the batch
has for each group goes to an append-only log keyed by batch id, as do rejected responses; a
batch that is replayed after a failure rewrites its own entry. The current standing of a group
is its newest entry by fetch time, so neither the order of arrival nor repeats matter.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlake.functions import epoch_to_timestamp
from ladderlake.operators.dedup import latest_by_key
from ladderlake.sinks import land_partitioned
from ladderlake.sources.ladder import LadderResponses
from ladderlake.sources.tables import INPUT_SCHEMAS

STANDING_COLUMNS = ["statgroup_id", "current_rank", "current_rating", "wins", "losses", "last_match_date", "fetched_at"]


def newest_standings(standings: DataFrame) -> DataFrame:
    """One row per group: the latest fetch, then the greater page number, then the greater values."""
    return latest_by_key(standings, ["statgroup_id"], ["fetched_at", "page_no"], STANDING_COLUMNS[1:-1])


def standings_of(responses: LadderResponses) -> DataFrame:
    """The newest standing of every group that an accepted response lists."""
    return newest_standings(responses.accepted_stats.select(
        "statgroup_id", F.col("rank").alias("current_rank"), F.col("rating").alias("current_rating"), "wins", "losses",
        epoch_to_timestamp("lastmatchdate").alias("last_match_date"), "fetched_at", "page_no"))


def stream_standings(spark: SparkSession, landing: str, published: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Publish the standings of all responses under ``landing`` that no earlier run has committed."""
    reader = spark.readStream.schema(INPUT_SCHEMAS["ladder_pages"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def publish(batch: DataFrame, batch_id: int) -> None:
        responses = LadderResponses(batch)
        rejected = responses.verdicts.where("NOT accepted").select("page_no", "fetched_at", "reason")
        for name, rows in (("standings", standings_of(responses)), ("rejected", rejected)):
            land_partitioned(rows.withColumn("batch_id", F.lit(batch_id).cast("long")),
                             os.path.join(published, name), "batch_id")

    (reader.parquet(landing).writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def current_standings(spark: SparkSession, published: str) -> DataFrame:
    """Each group's newest published standing."""
    log = spark.read.parquet(os.path.join(published, "standings")).drop("batch_id")
    return newest_standings(log).select(*STANDING_COLUMNS)


def rejected_responses(spark: SparkSession, published: str) -> DataFrame:
    """Every response that was left out, with the reason."""
    return spark.read.parquet(os.path.join(published, "rejected")).drop("batch_id")
