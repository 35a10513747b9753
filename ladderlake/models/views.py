"""Landed raw data as named views that follow the load window.

The views are SQL text over the landing and the control table, and hold no data. Each query reads the
window anew, so a changed window shows at once, and opens only the weeks inside it.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from ladderlake.models.bronze import MATCH_SOURCE
from ladderlake.sources.ladder import DOCUMENT
from ladderlake.sources.tables import MATCH_COLUMNS, PLAYER_COLUMNS

VIEWS = ["raw_matches", "raw_players", "raw_ladder"]


def publish(spark: SparkSession, landing: str, control: str, env: str) -> list[str]:
    """Define the views over ``landing`` (folders ``matches``, ``players`` and ``ladder``); return their names.

    ``control`` is the stored control table. An environment without a window shows no dumps. The
    ladder has one row per landed page, whatever the window.
    """
    name = env.replace("\\", "\\\\").replace("'", "\\'")
    bound = lambda column: f"(SELECT {column} FROM parquet.`{control}` WHERE environment = '{name}')"
    texts = [f"SELECT DISTINCT {', '.join(columns)}, '{MATCH_SOURCE}' AS source, file_date "
             f"FROM parquet.`{os.path.join(landing, dataset)}` "
             f"WHERE file_date > {bound('load_start_date')} AND file_date <= {bound('load_end_date')}"
             for dataset, columns in (("matches", MATCH_COLUMNS), ("players", PLAYER_COLUMNS))]
    # one document per line, read with its declared fields: finding them out would take a pass over all pages
    texts.append(f"SELECT page.*, page_no FROM (SELECT from_json(value, '{DOCUMENT}') AS page, page_no "
                 f"FROM text.`{os.path.join(landing, 'ladder')}`)")
    for view, text in zip(VIEWS, texts):
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS {text}")
    return VIEWS
