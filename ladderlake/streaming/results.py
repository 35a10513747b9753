"""Results of ranked 1v1 games as soon as both their match row and their players have landed.

Match and player files are one stream. Its state holds, for each game, the newest match row and the
distinct players seen, so files may arrive in any order and weeks apart. Each batch publishes the
games it touched to a log keyed by batch id. A game without a clear result is published as such,
which withdraws a result that a later file has put in doubt.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlake.functions import round_half_up_long
from ladderlake.models.silver import RANKED_1V1
from ladderlake.operators.dedup import latest_by_key
from ladderlake.sinks import land_partitioned
from ladderlake.sources.tables import INPUT_SCHEMAS

RESULT_COLUMNS = ["game_id", "started_timestamp", "map", "patch", "winner_id", "winner_civ", "loser_id", "loser_civ"]
NEWEST = ["ldts", "rsrc", "started_timestamp", "map", "patch"]


def game_results(matches: DataFrame, players: DataFrame) -> DataFrame:
    """One row per game, batch or stream; ``winner_id`` is NULL where there is no clear result.

    A result needs a ranked 1v1 match row and exactly two distinct players, of different ids and teams,
    of whom one won and one lost.
    """
    rows = matches.where(F.col("leaderboard") == F.lit(RANKED_1V1)).select("game_id", F.struct(*NEWEST).alias("match"))
    seen = players.select("game_id", F.struct("winner", round_half_up_long("profile_id").alias("id"), "team", "civ").alias("player"))
    games = rows.unionByName(seen, allowMissingColumns=True).groupBy("game_id").agg(
        F.max("match").alias("match"), F.array_sort(F.collect_set("player")).alias("players"))
    lost, won = F.get("players", F.lit(0)), F.get("players", F.lit(1))  # false before true
    clear = (F.col("match").isNotNull() & (F.size("players") == 2) & ~lost["winner"] & won["winner"]
             & (lost["id"] != won["id"]) & (lost["team"] != won["team"]))
    of = lambda side, field: F.when(clear, side[field])
    return games.select("game_id", *[F.col(f"match.{c}").alias(c) for c in NEWEST[2:]],
                        of(won, "id").alias("winner_id"), of(won, "civ").alias("winner_civ"),
                        of(lost, "id").alias("loser_id"), of(lost, "civ").alias("loser_civ"))


def stream_results(spark: SparkSession, landing: str, published: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Publish the games of all files under ``landing`` (folders ``matches`` and ``players``) not yet committed."""
    def stream(dataset: str, table: str) -> DataFrame:
        reader = spark.readStream.schema(INPUT_SCHEMAS[table])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(os.path.join(landing, dataset))

    def publish(batch: DataFrame, batch_id: int) -> None:
        land_partitioned(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), published, "batch_id")

    (game_results(stream("matches", "match_dumps"), stream("players", "player_dumps"))
     .writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def current_results(spark: SparkSession, published: str) -> DataFrame:
    """The newest published result of every game that has one."""
    newest = latest_by_key(spark.read.parquet(published), ["game_id"], ["batch_id"])
    return newest.where("winner_id IS NOT NULL").select(*RESULT_COLUMNS)
