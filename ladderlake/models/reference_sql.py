"""Reference SQL for DuckDB that states what several jobs return.

Each constant is a complete query over the raw tables registered as views under their
own names (``match_dumps``, ``player_dumps``, ``load_control`` and so on) for the
default environment ``dev`` and run date 2024-04-22. Tests run the Spark job and the
SQL on the same tables and compare the rows. The SQL is a specification: it favours
plain, obviously-correct statements over speed.
"""

# Common table expressions: the load window, raw views, bronze and silver tables.
_PRELUDE = """
WITH win AS (
  SELECT load_start_date AS s, load_end_date AS e FROM load_control WHERE environment = 'dev'
),
raw_m AS (
  SELECT DISTINCT m.game_id, m.started_timestamp, m.duration, m.irl_duration, m.map,
         m.leaderboard, m.game_type, m.game_speed, m.starting_age, m.mirror, m.num_players,
         m.patch, m.raw_match_type, m.replay_enhanced, m.avg_elo, m.team_0_elo, m.team_1_elo,
         m.rsrc, m.ldts, 'MATCH_DUMPS' AS source,
         TRY_CAST(string_split(m.rsrc, '/')[3] AS DATE) AS file_date
  FROM match_dumps m, win
  WHERE TRY_CAST(string_split(m.rsrc, '/')[3] AS DATE) > win.s
    AND TRY_CAST(string_split(m.rsrc, '/')[3] AS DATE) <= win.e
),
raw_p AS (
  SELECT DISTINCT p.game_id, p.profile_id, p.team, p.civ, p.winner, p.old_rating,
         p.new_rating, p.match_rating_diff, p.replay_summary_raw, p.rsrc, p.ldts,
         'MATCH_DUMPS' AS source, TRY_CAST(string_split(p.rsrc, '/')[3] AS DATE) AS file_date
  FROM player_dumps p, win
  WHERE TRY_CAST(string_split(p.rsrc, '/')[3] AS DATE) > win.s
    AND TRY_CAST(string_split(p.rsrc, '/')[3] AS DATE) <= win.e
),
bronze_m AS (
  SELECT TRY_CAST(round(avg_elo, 2) AS DECIMAL(38,2)) AS avg_elo,
         duration, game_id, game_speed, game_type, irl_duration, leaderboard, map, mirror,
         num_players, CAST(patch AS VARCHAR) AS patch,
         CASE WHEN isnan(raw_match_type) THEN NULL ELSE CAST(raw_match_type AS VARCHAR) END AS raw_match_type,
         replay_enhanced, started_timestamp, starting_age,
         TRY_CAST(round(team_0_elo, 2) AS DECIMAL(38,2)) AS team_0_elo,
         TRY_CAST(round(team_1_elo, 2) AS DECIMAL(38,2)) AS team_1_elo,
         rsrc, ldts, source, file_date
  FROM raw_m
),
bronze_p AS (
  SELECT civ, game_id,
         TRY_CAST(round(match_rating_diff) AS BIGINT) AS match_rating_diff,
         new_rating, old_rating,
         TRY_CAST(round(profile_id) AS BIGINT) AS profile_id,
         CASE WHEN replay_summary_raw IS NULL THEN NULL ELSE [replay_summary_raw] END AS replay_summary_raw,
         CAST(team AS VARCHAR) AS team, winner, rsrc, ldts, source, file_date
  FROM raw_p
),
silver_m AS (
  SELECT game_id, map, game_type, game_speed, starting_age, num_players, avg_elo,
         CAST(substr(CAST(duration AS VARCHAR), 1, 4) AS BIGINT) AS game_duration_secs,
         CAST(substr(CAST(irl_duration AS VARCHAR), 1, 4) AS BIGINT) AS actual_duration_secs,
         started_timestamp AS game_started_timestamp, CAST(started_timestamp AS DATE) AS game_date,
         CAST(round(team_0_elo) AS BIGINT) AS team_0_elo, CAST(round(team_1_elo) AS BIGINT) AS team_1_elo,
         leaderboard, mirror, patch, rsrc, ldts, source, file_date
  FROM bronze_m WHERE leaderboard = 'random_map'
),
silver_pm AS (
  SELECT md5(CAST(game_id AS VARCHAR) || '~' || CAST(profile_id AS VARCHAR)) AS id, game_id, team,
         profile_id, civ, winner, match_rating_diff, new_rating, old_rating, source, file_date
  FROM bronze_p WHERE profile_id IS NOT NULL
),
latest_m AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY ldts DESC NULLS LAST,
        rsrc DESC NULLS LAST, avg_elo DESC NULLS LAST, duration DESC NULLS LAST,
        game_speed DESC NULLS LAST, game_type DESC NULLS LAST, irl_duration DESC NULLS LAST,
        leaderboard DESC NULLS LAST, map DESC NULLS LAST, mirror DESC NULLS LAST,
        num_players DESC NULLS LAST, patch DESC NULLS LAST, raw_match_type DESC NULLS LAST,
        replay_enhanced DESC NULLS LAST, started_timestamp DESC NULLS LAST,
        starting_age DESC NULLS LAST, team_0_elo DESC NULLS LAST, team_1_elo DESC NULLS LAST) AS rn
    FROM bronze_m) WHERE rn = 1
),
week_m AS (
  SELECT *, CAST(started_timestamp AS DATE) - CAST(dayofweek(started_timestamp) AS INTEGER) AS week_start
  FROM latest_m
)
"""

RAW_MATCHES_VIEW_SQL = _PRELUDE + "SELECT * FROM raw_m"
RAW_PLAYERS_VIEW_SQL = _PRELUDE + "SELECT * FROM raw_p"
BRONZE_MATCHES_SQL = _PRELUDE + "SELECT * FROM bronze_m"
BRONZE_PLAYERS_SQL = _PRELUDE + "SELECT * FROM bronze_p"
SILVER_MATCHES_SQL = _PRELUDE + "SELECT * FROM silver_m"
SILVER_PLAYER_MATCHES_SQL = _PRELUDE + "SELECT * FROM silver_pm"

DIM_CIV_SQL = _PRELUDE + """
SELECT md5(civ) AS civ_pk, civ AS civ_name, '' AS civ_weaknesses, '' AS civ_strengths,
       DATE '2024-04-22' AS load_date
FROM (SELECT DISTINCT civ FROM bronze_p WHERE civ IS NOT NULL)
"""

DIM_MATCH_SQL = _PRELUDE + """
SELECT md5(CAST(game_id AS VARCHAR) || '~' || source) AS match_pk, game_id, map, avg_elo,
       game_duration_secs, actual_duration_secs, game_started_timestamp, game_date, team_0_elo,
       team_1_elo, leaderboard, mirror, patch, rsrc, DATE '2024-04-22' AS load_date, source, file_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY game_id, source ORDER BY ldts DESC NULLS LAST,
      rsrc DESC NULLS LAST, map DESC NULLS LAST, game_type DESC NULLS LAST,
      game_speed DESC NULLS LAST, starting_age DESC NULLS LAST, num_players DESC NULLS LAST,
      avg_elo DESC NULLS LAST, game_duration_secs DESC NULLS LAST,
      actual_duration_secs DESC NULLS LAST, game_started_timestamp DESC NULLS LAST,
      game_date DESC NULLS LAST, team_0_elo DESC NULLS LAST, team_1_elo DESC NULLS LAST,
      leaderboard DESC NULLS LAST, mirror DESC NULLS LAST, patch DESC NULLS LAST,
      file_date DESC NULLS LAST) AS rn
  FROM silver_m) WHERE rn = 1
"""

WEEKLY_ACTIVITY_SQL = _PRELUDE + """,
players AS (
  SELECT w.week_start, w.leaderboard, p.profile_id
  FROM bronze_p p JOIN week_m w ON p.game_id = w.game_id WHERE p.profile_id IS NOT NULL
),
per_match AS (
  SELECT week_start, leaderboard, count(DISTINCT game_id) AS matches,
         avg(irl_duration / 1e9) AS mean_real_secs
  FROM week_m GROUP BY ALL
),
per_player AS (
  SELECT week_start, leaderboard, count(*) AS appearances, count(DISTINCT profile_id) AS players
  FROM players GROUP BY ALL
)
SELECT m.week_start, m.leaderboard, m.matches, coalesce(p.appearances, 0) AS appearances,
       coalesce(p.players, 0) AS players, m.mean_real_secs
FROM per_match m LEFT JOIN per_player p
  ON m.week_start IS NOT DISTINCT FROM p.week_start AND m.leaderboard IS NOT DISTINCT FROM p.leaderboard
"""

TEAM_GAME_CIV_PERFORMANCE_SQL = _PRELUDE + """
SELECT m.leaderboard, p.civ, count(*) AS games, count(*) FILTER (WHERE p.winner) AS wins,
       count(*) FILTER (WHERE p.winner) / count(*) AS win_rate
FROM bronze_p p JOIN latest_m m ON p.game_id = m.game_id
WHERE m.leaderboard IS NOT NULL AND m.leaderboard <> 'random_map'
  AND p.profile_id IS NOT NULL AND p.winner IS NOT NULL
GROUP BY ALL
"""

CIV_PICK_RATES_SQL = _PRELUDE + """,
picks AS (
  SELECT w.leaderboard, w.week_start, p.civ, count(*) AS picks
  FROM bronze_p p JOIN week_m w ON p.game_id = w.game_id GROUP BY ALL
)
SELECT leaderboard, week_start, civ, picks,
       picks / sum(picks) OVER (PARTITION BY leaderboard, week_start) AS share
FROM picks
"""

WEEKLY_RATING_TREND_SQL = _PRELUDE + """
SELECT w.week_start, w.leaderboard, count(*) AS appearances, avg(p.old_rating) AS mean_old_rating,
       avg(p.new_rating - p.old_rating) AS mean_change,
       avg(CASE WHEN p.new_rating > p.old_rating THEN 1.0 ELSE 0.0 END) AS gain_share
FROM bronze_p p JOIN week_m w ON p.game_id = w.game_id
WHERE p.profile_id IS NOT NULL AND p.old_rating IS NOT NULL AND p.new_rating IS NOT NULL
GROUP BY ALL
"""

NEW_PLAYERS_PER_WEEK_SQL = _PRELUDE + """,
app AS (
  SELECT p.profile_id, w.started_timestamp, w.week_start
  FROM bronze_p p JOIN week_m w ON p.game_id = w.game_id WHERE p.profile_id IS NOT NULL
),
firsts AS (
  SELECT profile_id, CAST(min(started_timestamp) AS DATE)
         - CAST(dayofweek(min(started_timestamp)) AS INTEGER) AS first_week
  FROM app GROUP BY profile_id
),
weeks AS (SELECT DISTINCT profile_id, week_start FROM app)
SELECT w.week_start, count(*) AS active_players,
       count(*) FILTER (WHERE w.week_start IS NOT DISTINCT FROM f.first_week) AS new_players
FROM weeks w JOIN firsts f USING (profile_id)
GROUP BY w.week_start
"""

DURATION_PREFIX_AUDIT_SQL = """
SELECT game_id, rsrc,
       CAST(substr(CAST(duration AS VARCHAR), 1, 4) AS BIGINT) AS prefix_secs,
       CAST(floor(duration / 1000000000) AS BIGINT) AS exact_secs,
       CAST(substr(CAST(irl_duration AS VARCHAR), 1, 4) AS BIGINT) AS irl_prefix_secs,
       CAST(floor(irl_duration / 1000000000) AS BIGINT) AS irl_exact_secs,
       CAST(substr(CAST(duration AS VARCHAR), 1, 4) AS BIGINT) = CAST(floor(duration / 1000000000) AS BIGINT)
         AND CAST(substr(CAST(irl_duration AS VARCHAR), 1, 4) AS BIGINT)
             = CAST(floor(irl_duration / 1000000000) AS BIGINT) AS agree
FROM (SELECT DISTINCT game_id, rsrc, duration, irl_duration FROM match_dumps
      WHERE duration IS NOT NULL AND irl_duration IS NOT NULL)
"""

LANDING_WATERMARKS_SQL = """
SELECT 'matches' AS dataset, count(DISTINCT rsrc) AS files,
       max(TRY_CAST(string_split(rsrc, '/')[3] AS DATE)) AS max_file_date, max(ldts) AS max_ldts,
       count(*) AS rows FROM match_dumps
UNION ALL
SELECT 'players', count(DISTINCT rsrc), max(TRY_CAST(string_split(rsrc, '/')[3] AS DATE)),
       max(ldts), count(*) FROM player_dumps
UNION ALL
SELECT 'ladder', count(DISTINCT page_no), NULL, max(fetched_at), count(*) FROM ladder_pages
"""

LATE_MATCH_ROWS_SQL = """
SELECT game_id, rsrc, file_date, started_timestamp,
       CASE WHEN CAST(started_timestamp AS DATE) < file_date
            THEN CAST(started_timestamp AS DATE) - file_date
            ELSE CAST(started_timestamp AS DATE) - (file_date + 6) END AS days_off
FROM (SELECT DISTINCT game_id, rsrc, started_timestamp,
             TRY_CAST(string_split(rsrc, '/')[3] AS DATE) AS file_date
      FROM match_dumps WHERE started_timestamp IS NOT NULL)
WHERE CAST(started_timestamp AS DATE) < file_date OR CAST(started_timestamp AS DATE) > file_date + 6
"""

ORPHAN_PLAYER_ROWS_SQL = """
SELECT game_id, count(*) AS player_rows,
       count(DISTINCT CASE WHEN isnan(profile_id) THEN NULL ELSE profile_id END) AS distinct_profiles,
       min(TRY_CAST(string_split(rsrc, '/')[3] AS DATE)) AS first_file_date,
       max(TRY_CAST(string_split(rsrc, '/')[3] AS DATE)) AS last_file_date
FROM player_dumps
WHERE game_id IS NOT NULL
  AND game_id NOT IN (SELECT game_id FROM match_dumps WHERE game_id IS NOT NULL)
GROUP BY game_id
"""

RATING_CHANGE_ANOMALIES_SQL = """
SELECT game_id, CASE WHEN isnan(profile_id) THEN NULL ELSE profile_id END AS profile_id, team,
       winner, old_rating, new_rating, new_rating - old_rating AS delta,
       CASE WHEN winner AND new_rating < old_rating THEN 'win_lost_rating'
            ELSE 'loss_gained_rating' END AS problem, rsrc
FROM (SELECT DISTINCT * FROM player_dumps)
WHERE (winner AND new_rating < old_rating) OR (NOT winner AND new_rating > old_rating)
"""

MATCH_RESULT_CONFLICTS_SQL = """
WITH t AS (
  SELECT DISTINCT game_id, CASE WHEN isnan(profile_id) THEN NULL ELSE profile_id END AS profile_id,
         team, winner
  FROM player_dumps WHERE game_id IS NOT NULL AND team IS NOT NULL AND winner IS NOT NULL
),
teams AS (
  SELECT game_id, team, count(*) AS n, count(*) FILTER (WHERE winner) AS w FROM t GROUP BY ALL
),
games AS (
  SELECT game_id, count(*) AS teams, sum(n) AS player_rows,
         count(*) FILTER (WHERE w > 0 AND w < n) AS split,
         count(*) FILTER (WHERE w = n) AS winning
  FROM teams GROUP BY game_id
)
SELECT game_id,
       CASE WHEN split > 0 THEN 'split_team' WHEN winning = 0 THEN 'no_winner'
            ELSE 'several_winners' END AS problem,
       teams, CAST(player_rows AS BIGINT) AS player_rows
FROM games WHERE split > 0 OR winning = 0 OR winning > 1
"""

PROFILE_ID_QUALITY_BY_WEEK_SQL = """
SELECT rsrc, TRY_CAST(string_split(rsrc, '/')[3] AS DATE) AS file_date, count(*) AS rows,
       count(*) FILTER (WHERE profile_id IS NULL) AS null_ids,
       count(*) FILTER (WHERE isnan(profile_id)) AS nan_ids,
       count(*) FILTER (WHERE isfinite(profile_id) AND profile_id <> floor(profile_id)) AS fractional_ids,
       count(*) FILTER (WHERE isfinite(profile_id) AND profile_id = floor(profile_id)) AS integral_ids
FROM player_dumps GROUP BY rsrc
"""

DUPLICATE_DUMP_ROWS_SQL = """
WITH m_files AS (
  SELECT rsrc, count(*) AS rows FROM match_dumps GROUP BY rsrc
), m_distinct AS (
  SELECT rsrc, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM match_dumps) GROUP BY rsrc
), m_ids AS (
  SELECT DISTINCT game_id, rsrc FROM match_dumps WHERE game_id IS NOT NULL
), m_shared AS (
  SELECT rsrc, count(*) AS shared_game_ids FROM m_ids
  WHERE game_id IN (SELECT game_id FROM m_ids GROUP BY game_id HAVING count(*) > 1)
  GROUP BY rsrc
), p_files AS (
  SELECT rsrc, count(*) AS rows FROM player_dumps GROUP BY rsrc
), p_distinct AS (
  SELECT rsrc, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM player_dumps) GROUP BY rsrc
), p_ids AS (
  SELECT DISTINCT game_id, rsrc FROM player_dumps WHERE game_id IS NOT NULL
), p_shared AS (
  SELECT rsrc, count(*) AS shared_game_ids FROM p_ids
  WHERE game_id IN (SELECT game_id FROM p_ids GROUP BY game_id HAVING count(*) > 1)
  GROUP BY rsrc
)
SELECT 'matches' AS dataset, f.rsrc, TRY_CAST(string_split(f.rsrc, '/')[3] AS DATE) AS file_date,
       f.rows, d.distinct_rows, f.rows - d.distinct_rows AS repeated_rows,
       coalesce(s.shared_game_ids, 0) AS shared_game_ids
FROM m_files f JOIN m_distinct d USING (rsrc) LEFT JOIN m_shared s USING (rsrc)
UNION ALL
SELECT 'players', f.rsrc, TRY_CAST(string_split(f.rsrc, '/')[3] AS DATE), f.rows, d.distinct_rows,
       f.rows - d.distinct_rows, coalesce(s.shared_game_ids, 0)
FROM p_files f JOIN p_distinct d USING (rsrc) LEFT JOIN p_shared s USING (rsrc)
"""

PLAN_DUMP_WEEKS_SQL = """
WITH w AS (
  SELECT coalesce(load_start_date, DATE '2024-04-22' - 90) AS s,
         coalesce(load_end_date, DATE '2024-04-22' - 1) AS e
  FROM load_control WHERE environment = 'dev'
),
sundays AS (
  SELECT CAST(unnest(generate_series(CAST(s AS TIMESTAMP), CAST(e AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d, e
  FROM w
),
weeks AS (SELECT d AS week_start, d + 6 AS week_end FROM sundays WHERE dayofweek(d) = 0 AND d + 6 <= e),
ds AS (SELECT unnest(['matches', 'players']) AS dataset)
SELECT week_start, week_end, strftime(week_start, '%Y-%m-%d') || '_' || strftime(week_end, '%Y-%m-%d') AS query_str,
       dataset, strftime(week_start, '%Y-%m-%d') || '_' || dataset AS name,
       strftime(week_start, '%Y-%m-%d') || '_' || strftime(week_end, '%Y-%m-%d') || '/' || dataset || '.parquet' AS path
FROM weeks, ds
"""

INGEST_DUMP_CATALOG_SQL = """
SELECT fetched_on, d.start_date, d.end_date, d.num_matches, d.num_players, d.matches_url,
       d.players_url, d.match_checksum, d.player_checksum, d.num_matches = 0 AS is_empty
FROM (
  SELECT fetched_on, unnest(db_dumps) AS d FROM dump_catalog
  WHERE NOT coalesce(list_bool_or(list_transform(db_dumps, lambda x: x.start_date IS NULL
        OR x.num_matches IS NULL OR x.matches_url IS NULL OR x.players_url IS NULL)), false)
)
"""

LATE_WEEK_AUDIT_SQL = """
WITH files AS (
  SELECT 'matches' AS dataset, rsrc, TRY_CAST(string_split(rsrc, '/')[3] AS DATE) AS file_date,
         max(ldts) AS landed_at FROM match_dumps GROUP BY rsrc
  UNION ALL
  SELECT 'players', rsrc, TRY_CAST(string_split(rsrc, '/')[3] AS DATE), max(ldts)
  FROM player_dumps GROUP BY rsrc
)
SELECT a.dataset, a.file_date, a.landed_at, max(b.file_date) AS overtaken_by,
       max(b.landed_at) AS overtaken_at
FROM files a JOIN files b
  ON a.dataset = b.dataset AND b.file_date > a.file_date AND b.landed_at < a.landed_at
GROUP BY a.dataset, a.file_date, a.landed_at
"""

PLAYER_RETENTION_COHORTS_SQL = _PRELUDE + """,
app AS (
  SELECT p.profile_id, w.started_timestamp, w.week_start
  FROM bronze_p p JOIN week_m w ON p.game_id = w.game_id WHERE p.profile_id IS NOT NULL
),
firsts AS (
  SELECT profile_id, CAST(min(started_timestamp) AS DATE)
         - CAST(dayofweek(min(started_timestamp)) AS INTEGER) AS first_week
  FROM app GROUP BY profile_id
),
pw AS (
  SELECT DISTINCT a.profile_id, a.week_start, f.first_week
  FROM app a JOIN firsts f USING (profile_id)
  WHERE a.week_start IS NOT NULL AND f.first_week IS NOT NULL
),
last_week AS (SELECT max(week_start) AS lw FROM pw),
sizes AS (
  SELECT first_week AS cohort_week, count(DISTINCT profile_id) AS cohort_size FROM pw GROUP BY 1
),
offsets AS (
  SELECT cohort_week, cohort_size,
         unnest(range(0, CAST((lw - cohort_week) / 7 AS BIGINT) + 1)) AS week_offset
  FROM sizes, last_week
),
act AS (
  SELECT first_week AS cohort_week, CAST((week_start - first_week) / 7 AS BIGINT) AS week_offset,
         count(*) AS active
  FROM pw GROUP BY ALL
)
SELECT o.cohort_week, CAST(o.week_offset AS BIGINT) AS week_offset, o.cohort_size,
       coalesce(a.active, 0) AS active, coalesce(a.active, 0) / o.cohort_size AS retention
FROM offsets o LEFT JOIN act a USING (cohort_week, week_offset)
"""

_MATCH_REQUIRED = ["game_id", "started_timestamp", "duration", "irl_duration", "map",
                   "leaderboard", "game_type", "game_speed", "starting_age", "mirror",
                   "num_players", "patch", "replay_enhanced", "avg_elo", "team_0_elo",
                   "team_1_elo", "rsrc", "ldts"]
_PLAYER_REQUIRED = ["game_id", "team", "civ", "winner", "old_rating", "new_rating",
                    "match_rating_diff"]

MATCH_ROW_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    [f"SELECT game_id, rsrc, TRY_CAST(string_split(rsrc, '/')[3] AS DATE) AS file_date, "
     f"'{c}' AS field, 'null' AS problem FROM match_dumps WHERE {c} IS NULL"
     for c in _MATCH_REQUIRED]
    + ["SELECT game_id, rsrc, TRY_CAST(string_split(rsrc, '/')[3] AS DATE), 'raw_match_type', "
       "'not_integer' FROM match_dumps WHERE raw_match_type IS NOT NULL "
       "AND NOT isnan(raw_match_type) AND NOT (isfinite(raw_match_type) "
       "AND raw_match_type = floor(raw_match_type))"])

PLAYER_ROW_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT game_id, CASE WHEN isnan(profile_id) THEN NULL ELSE profile_id END AS profile_id, "
    f"rsrc, TRY_CAST(string_split(rsrc, '/')[3] AS DATE) AS file_date, '{c}' AS field, "
    f"'null' AS problem FROM player_dumps WHERE {c} IS NULL"
    for c in _PLAYER_REQUIRED)

CATALOG_LANDING_RECONCILIATION_SQL = """
WITH newest AS (SELECT * FROM dump_catalog ORDER BY fetched_on DESC LIMIT 1),
listed AS (
  SELECT d.start_date AS week_start, max(d.num_matches) AS claimed_matches
  FROM (SELECT unnest(db_dumps) AS d FROM newest) GROUP BY 1
),
m AS (
  SELECT TRY_CAST(string_split(rsrc, '/')[3] AS DATE) AS week_start,
         count(DISTINCT game_id) AS landed_matches, count(*) AS match_rows
  FROM match_dumps GROUP BY 1
),
p AS (
  SELECT TRY_CAST(string_split(rsrc, '/')[3] AS DATE) AS week_start,
         count(*) AS landed_player_rows
  FROM player_dumps GROUP BY 1
),
weeks AS (
  SELECT week_start FROM listed UNION SELECT week_start FROM m UNION SELECT week_start FROM p
)
SELECT w.week_start, l.week_start IS NOT NULL AS listed, l.claimed_matches,
       coalesce(m.landed_matches, 0) AS landed_matches,
       coalesce(p.landed_player_rows, 0) AS landed_player_rows,
       CASE WHEN l.claimed_matches = 0 THEN 'empty'
            WHEN l.week_start IS NOT NULL AND m.match_rows IS NULL THEN 'not_landed'
            WHEN l.week_start IS NULL THEN 'unlisted' ELSE 'ok' END AS status
FROM weeks w LEFT JOIN listed l USING (week_start) LEFT JOIN m USING (week_start)
     LEFT JOIN p USING (week_start)
WHERE w.week_start IS NOT NULL
"""

def _ingest_sql(table: str, dataset: str, invalid: str) -> str:
    return f"""
WITH w AS (SELECT load_start_date AS s, load_end_date AS e FROM load_control WHERE environment = 'dev'),
days AS (
  SELECT CAST(unnest(generate_series(CAST(s AS TIMESTAMP), CAST(e AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d, e
  FROM w WHERE s IS NOT NULL AND e IS NOT NULL
),
weeks AS (SELECT d AS week_start FROM days WHERE dayofweek(d) = 0 AND d + 6 <= e),
r AS (SELECT TRY_CAST(string_split(rsrc, '/')[3] AS DATE) AS fd, {invalid} AS bad FROM {table})
SELECT weeks.week_start, '{dataset}' AS dataset,
       CASE WHEN count(r.fd) > 0 THEN 'landed' ELSE 'skipped' END AS status,
       count(r.fd) AS rows_landed, count(*) FILTER (WHERE r.bad) AS invalid_rows
FROM weeks LEFT JOIN r ON r.fd = weeks.week_start
GROUP BY weeks.week_start
"""


INGEST_MATCH_DUMPS_SQL = _ingest_sql(
    "match_dumps", "matches",
    "(" + " OR ".join(f"{c} IS NULL" for c in _MATCH_REQUIRED) + ") OR (raw_match_type IS NOT NULL "
    "AND NOT isnan(raw_match_type) AND NOT (isfinite(raw_match_type) "
    "AND raw_match_type = floor(raw_match_type)))")
INGEST_PLAYER_DUMPS_SQL = _ingest_sql(
    "player_dumps", "players",
    "(" + " OR ".join(f"{c} IS NULL" for c in _PLAYER_REQUIRED + ["rsrc", "ldts"]) + ")")

PLAN_LADDER_OFFSETS_SQL = """
WITH parsed AS (
  SELECT fetched_at, json_type(body, '$.rankTotal') AS ty,
         json_extract_string(body, '$.rankTotal') AS txt
  FROM ladder_pages WHERE json_valid(body)
),
totals AS (
  SELECT fetched_at,
         CASE WHEN ty IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(txt AS BIGINT)
              WHEN ty = 'DOUBLE' AND TRY_CAST(txt AS DOUBLE) = floor(TRY_CAST(txt AS DOUBLE))
                THEN TRY_CAST(TRY_CAST(txt AS DOUBLE) AS BIGINT)
              WHEN ty = 'VARCHAR' AND regexp_full_match(txt, '-?[0-9]+') THEN TRY_CAST(txt AS BIGINT)
         END AS t
  FROM parsed
),
newest AS (
  SELECT coalesce((SELECT t FROM totals WHERE t IS NOT NULL ORDER BY fetched_at DESC, t DESC LIMIT 1), 0) AS t
),
planned AS (
  SELECT unnest(generate_series(1, (greatest(t, 0) + 99) // 100 + 1)) AS page_no FROM newest
)
SELECT page_no, (page_no - 1) * 100 + 1 AS start,
       page_no IN (SELECT page_no FROM ladder_pages) AS fetched
FROM planned
"""

# Queries stated here, by the name of the job that computes them.
REFERENCE_SQL = {
    "raw_matches_view": RAW_MATCHES_VIEW_SQL,
    "raw_players_view": RAW_PLAYERS_VIEW_SQL,
    "bronze_matches": BRONZE_MATCHES_SQL,
    "bronze_players": BRONZE_PLAYERS_SQL,
    "silver_matches": SILVER_MATCHES_SQL,
    "silver_player_matches": SILVER_PLAYER_MATCHES_SQL,
    "dim_civ": DIM_CIV_SQL,
    "dim_match": DIM_MATCH_SQL,
    "weekly_activity": WEEKLY_ACTIVITY_SQL,
    "team_game_civ_performance": TEAM_GAME_CIV_PERFORMANCE_SQL,
    "civ_pick_rates": CIV_PICK_RATES_SQL,
    "weekly_rating_trend": WEEKLY_RATING_TREND_SQL,
    "new_players_per_week": NEW_PLAYERS_PER_WEEK_SQL,
    "duration_prefix_audit": DURATION_PREFIX_AUDIT_SQL,
    "landing_watermarks": LANDING_WATERMARKS_SQL,
    "late_match_rows": LATE_MATCH_ROWS_SQL,
    "orphan_player_rows": ORPHAN_PLAYER_ROWS_SQL,
    "rating_change_anomalies": RATING_CHANGE_ANOMALIES_SQL,
    "match_result_conflicts": MATCH_RESULT_CONFLICTS_SQL,
    "profile_id_quality_by_week": PROFILE_ID_QUALITY_BY_WEEK_SQL,
    "duplicate_dump_rows": DUPLICATE_DUMP_ROWS_SQL,
    "plan_dump_weeks": PLAN_DUMP_WEEKS_SQL,
    "ingest_dump_catalog": INGEST_DUMP_CATALOG_SQL,
    "late_week_audit": LATE_WEEK_AUDIT_SQL,
    "player_retention_cohorts": PLAYER_RETENTION_COHORTS_SQL,
    "match_row_violations": MATCH_ROW_VIOLATIONS_SQL,
    "player_row_violations": PLAYER_ROW_VIOLATIONS_SQL,
    "catalog_landing_reconciliation": CATALOG_LANDING_RECONCILIATION_SQL,
    "ingest_match_dumps": INGEST_MATCH_DUMPS_SQL,
    "ingest_player_dumps": INGEST_PLAYER_DUMPS_SQL,
    "plan_ladder_offsets": PLAN_LADDER_OFFSETS_SQL,
}
