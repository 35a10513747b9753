"""Ladder (leaderboard) page responses: all-or-nothing validation and typing.

A response body is a JSON document with two sibling arrays, ``statGroups`` (groups
of members) and ``leaderboardStats`` (one standing per statgroup). Bodies are parsed
once into a ``VARIANT`` and exploded into one row per group, member and stat with
its zero-based position. Each element is then checked against the contract with
flat column expressions, so every violation is located by its path
(``statGroups[3].members[0].alias``), and a response is accepted only when it has
none. Typed rows come from the same element rows.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlake.functions import json as J
from ladderlake.operators.dedup import latest_by_key
from ladderlake.session import cut_lineage

# Declared fields of the ladder contract, in document order, with their JSON kinds:
# "int" = whole number (integral floats and digit strings allowed), "str" = string,
# "num" = any number, "arr" = array. Required fields must be present and non-null.
GROUP_FIELDS = [("id", "int", True), ("name", "str", False), ("type", "int", False),
                ("members", "arr", True)]
MEMBER_FIELDS = [("profile_id", "num", False), ("name", "str", False), ("alias", "str", True),
                 ("personal_statgroup_id", "int", False), ("xp", "int", False),
                 ("level", "int", False), ("leaderboardregion_id", "int", False),
                 ("country", "str", True)]
STAT_FIELDS = [("statgroup_id", "int", True), ("leaderboard_id", "int", False),
               ("wins", "int", False), ("losses", "int", False), ("streak", "int", False),
               ("disputes", "int", False), ("drops", "int", False), ("rank", "int", True),
               ("ranktotal", "int", False), ("ranklevel", "int", False), ("rating", "int", False),
               ("regionrank", "int", False), ("regionranktotal", "int", False),
               ("lastmatchdate", "int", True), ("highestrank", "int", False),
               ("highestranklevel", "int", False), ("highestrating", "int", False)]

PAGE_SIZE = 100
LADDER_SOURCE = "LADDER_API"
RESPONSE_KEY = ["page_no", "fetched_at"]

_VIOLATION = "struct<path:string,problem:string>"


def parse_pages(pages: DataFrame) -> DataFrame:
    """Distinct responses with the body parsed: ``page_no, fetched_at, start, doc``.

    Exact copies of a response (same page, fetch time and body) are kept once.
    Parsing and checking a body is the costly step, and a fetch lands as few large
    files, so responses are first spread by hash over the cluster's default
    parallelism; the de-duplication reuses that partitioning.
    """
    n = pages.sparkSession.sparkContext.defaultParallelism
    spread = pages.select("page_no", "fetched_at", "start", "body").repartition(
        n, "page_no", "fetched_at")
    return (spread.distinct()
            .select("page_no", "fetched_at", "start", F.try_parse_json("body").alias("doc")))


def _names(fields) -> list[str]:
    return [n for n, _, _ in fields]


def _v(name: str) -> str:
    return J.value_column(name)


def _t(name: str) -> str:
    return J.type_column(name)


def group_rows(parsed: DataFrame) -> DataFrame:
    """One row per ``statGroups`` element with its declared fields extracted.

    Columns ``page_no, fetched_at, gi`` plus ``_v_{field}`` / ``_t_{field}`` per group field.
    """
    arr = F.expr(J.array_elements_sql(J.field_sql("doc", "statGroups")))
    exploded = parsed.select(*RESPONSE_KEY, F.posexplode(arr).alias("gi", "g"))
    return exploded.select(*RESPONSE_KEY, "gi", *J.extract_fields("g", _names(GROUP_FIELDS)))


def member_rows(groups: DataFrame) -> DataFrame:
    """One row per member of every group, with the typed group fields and extracted member fields."""
    arr = F.expr(J.array_elements_sql(_v("members"), _t("members")))
    exploded = groups.select(
        *RESPONSE_KEY, "gi",
        F.expr(J.long_sql(_v("id"), _t("id"))).alias("id"),
        F.expr(J.text_sql(_v("name"), _t("name"))).alias("group_name"),
        F.expr(J.long_sql(_v("type"), _t("type"))).alias("type"),
        F.posexplode(arr).alias("mi", "m"))
    return exploded.select(*RESPONSE_KEY, "gi", "id", "group_name", "type", "mi",
                           *J.extract_fields("m", _names(MEMBER_FIELDS)))


def stat_rows(parsed: DataFrame) -> DataFrame:
    """One row per ``leaderboardStats`` element with its declared fields extracted."""
    arr = F.expr(J.array_elements_sql(J.field_sql("doc", "leaderboardStats")))
    exploded = parsed.select(*RESPONSE_KEY, F.posexplode(arr).alias("si", "s"))
    return exploded.select(*RESPONSE_KEY, "si", *J.extract_fields("s", _names(STAT_FIELDS)))


def _violation_sql(path: str, problem: str) -> str:
    return f"named_struct('path', {path}, 'problem', '{problem}')"


def _field_checks(fields, prefix: str) -> Column:
    """``array<struct<path, problem>>`` of the violations of one element's extracted fields.

    ``prefix`` is a SQL string expression giving the element's path, e.g.
    ``concat('leaderboardStats[', si, '].')``.
    """
    checks = []
    for name, kind, required in fields:
        v, t = _v(name), _t(name)
        path = f"concat({prefix}, '{name}')"
        wrong = (f"WHEN {J.present_sql(v)} AND NOT {J.KIND_SQL[kind](v, t)}"
                 f" THEN {_violation_sql(path, 'wrong_type')}")
        missing = (f"WHEN NOT {J.present_sql(v)} THEN {_violation_sql(path, 'missing')} "
                   if required else "")
        checks.append(f"CASE {missing}{wrong} END")
    return F.expr(f"CAST(array_compact(array({', '.join(checks)})) AS array<{_VIOLATION}>)")


def _top_checks() -> Column:
    checks = []
    for name in ("statGroups", "leaderboardStats"):
        v = J.field_sql("doc", name)
        checks.append(f"CASE WHEN NOT {J.present_sql(v)} THEN {_violation_sql(repr(name), 'missing')}"
                      f" WHEN NOT {J.array_sql(v)} THEN {_violation_sql(repr(name), 'wrong_type')}"
                      f" END")
    return F.expr(
        f"CASE WHEN doc IS NULL OR NOT {J.object_sql('doc')}"
        f" THEN CAST(array({_violation_sql(repr(''), 'unparseable')}) AS array<{_VIOLATION}>)"
        f" ELSE CAST(array_compact(array({', '.join(checks)})) AS array<{_VIOLATION}>) END")


def violations(parsed: DataFrame) -> DataFrame:
    """Every contract violation: ``page_no, fetched_at, path, problem``."""
    groups = group_rows(parsed)
    g_prefix = "concat('statGroups[', gi, '].')"
    m_prefix = "concat('statGroups[', gi, '].members[', mi, '].')"
    found = [
        parsed.select(*RESPONSE_KEY, _top_checks().alias("v")),
        groups.select(*RESPONSE_KEY, _field_checks(GROUP_FIELDS, g_prefix).alias("v")),
        member_rows(groups).select(*RESPONSE_KEY,
                                   _field_checks(MEMBER_FIELDS, m_prefix).alias("v")),
        stat_rows(parsed).select(*RESPONSE_KEY, _field_checks(
            STAT_FIELDS, "concat('leaderboardStats[', si, '].')").alias("v")),
    ]
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out.select(*RESPONSE_KEY, F.inline("v"))


def page_rejects(pages: DataFrame) -> DataFrame:
    """One row per violation per response, located by element path."""
    return violations(parse_pages(pages))


def validate_pages(pages: DataFrame, found: DataFrame | None = None) -> DataFrame:
    """One verdict per response row: ``page_no, fetched_at, start, accepted, reason``.

    ``reason`` lists the violations as ``path: problem`` (``<document>`` for the whole
    body) and is NULL when the response is accepted. ``found`` may pass the
    violations when they are already planned.
    """
    found = (violations(parse_pages(pages)) if found is None else found).select(
        *RESPONSE_KEY,
        F.concat_ws(": ", F.when(F.col("path") == "", F.lit("<document>"))
                    .otherwise(F.col("path")), F.col("problem")).alias("_text"))
    per_response = found.groupBy(*RESPONSE_KEY).agg(
        F.count(F.lit(1)).alias("_n"),
        F.array_join(F.array_sort(F.collect_set("_text")), "; ").alias("reason"))
    verdict = pages.select(*RESPONSE_KEY, "start").join(per_response, RESPONSE_KEY, "left")
    return verdict.select(*RESPONSE_KEY, "start", F.col("_n").isNull().alias("accepted"),
                          "reason")


def typed_stats(parsed: DataFrame) -> DataFrame:
    """Typed ``leaderboardStats`` elements with ``page_no, fetched_at, si``."""
    return stat_rows(parsed).select(
        *RESPONSE_KEY, "si",
        *[F.expr(J.long_sql(_v(n), _t(n))).alias(n) for n in _names(STAT_FIELDS)])


def typed_members(parsed: DataFrame) -> DataFrame:
    """Typed members with their group's ``id``, ``name`` (as ``group_name``) and ``type``."""
    return member_rows(group_rows(parsed)).select(
        *RESPONSE_KEY, "gi", "mi", "id", "group_name", "type",
        F.expr(f"try_cast(round({J.double_sql(_v('profile_id'), _t('profile_id'))}, 0) AS bigint)")
        .alias("profile_id"),
        F.expr(J.text_sql(_v("name"), _t("name"))).alias("name"),
        F.expr(J.text_sql(_v("alias"), _t("alias"))).alias("alias"),
        *[F.expr(J.long_sql(_v(n), _t(n))).alias(n)
          for n in ("personal_statgroup_id", "xp", "level", "leaderboardregion_id")],
        F.expr(J.text_sql(_v("country"), _t("country"))).alias("country"))


def landed_rsrc(page_no: Column | str) -> Column:
    """Name of the landed document of a page number."""
    p = F.col(page_no) if isinstance(page_no, str) else page_no
    return F.concat(F.lit("ladder/page_no="), p.cast("string"), F.lit("/page.json"))


def _with_lineage(df: DataFrame) -> DataFrame:
    return (df.withColumn("rsrc", landed_rsrc("page_no"))
            .withColumnRenamed("fetched_at", "ldts")
            .withColumn("source", F.lit(LADDER_SOURCE)))


def accepted_stats(pages: DataFrame) -> DataFrame:
    """Typed stats of every accepted response, landed or not."""
    return LadderResponses(pages).accepted_stats


class LadderResponses:
    """Every derived view of one set of ladder responses, each planned once.

    Leaderboards and statgroups both need the verdicts and the landed responses; sharing
    one instance keeps their plans identical, so Spark also reuses the shuffles.
    """

    def __init__(self, pages: DataFrame):
        self.pages = pages

    @cached_property
    def parsed(self) -> DataFrame:
        # Six branches (four contract checks, typed stats, typed members) read the parsed
        # responses; a reliable checkpoint parses each body once and lets a lost
        # executor recover from the checkpoint instead of re-parsing.
        return cut_lineage(parse_pages(self.pages))

    @cached_property
    def violations(self) -> DataFrame:
        return violations(self.parsed)

    @cached_property
    def verdicts(self) -> DataFrame:
        # One short row per response. Each table and report that is stored apart needs them,
        # and would check every element of every page again.
        return cut_lineage(validate_pages(self.pages, self.violations))

    @cached_property
    def accepted(self) -> DataFrame:
        return self.verdicts.where("accepted").select(*RESPONSE_KEY).distinct()

    @cached_property
    def landed(self) -> DataFrame:
        return latest_by_key(self.accepted, ["page_no"], ["fetched_at"])

    @cached_property
    def typed_stats(self) -> DataFrame:
        return typed_stats(self.parsed)

    @cached_property
    def typed_members(self) -> DataFrame:
        return typed_members(self.parsed)

    @cached_property
    def stats_candidates(self) -> DataFrame:
        return _with_lineage(self.typed_stats.join(self.landed, RESPONSE_KEY, "left_semi"))

    @cached_property
    def member_candidates(self) -> DataFrame:
        return _with_lineage(self.typed_members.join(self.landed, RESPONSE_KEY, "left_semi"))

    @cached_property
    def accepted_stats(self) -> DataFrame:
        return self.typed_stats.join(self.accepted, RESPONSE_KEY, "left_semi")


def rank_total(body: str = "body") -> Column:
    """The response's reported ``rankTotal`` as bigint; NULL when absent or invalid."""
    return F.expr(J.long_sql(J.field_sql(f"try_parse_json({body})", "rankTotal")))


def fetch_times_path(landing: str) -> str:
    """Where a landing of pages logs the fetch time of each document that it lands."""
    return os.path.join(landing, "_fetched")


def _declared(fields, **others: str) -> str:
    kinds = {"int": "bigint", "num": "bigint", "str": "string"}
    return ", ".join(f"`{n}`: {others.get(n) or kinds[k]}" for n, k, _ in fields)


#: The fields of a landed document.
DOCUMENT = (f"leaderboardStats array<struct<{_declared(STAT_FIELDS)}>>, statGroups array<struct<"
            f"{_declared(GROUP_FIELDS, members=f'array<struct<{_declared(MEMBER_FIELDS)}>>')}>>")


class LandedPages:
    """The typed elements of ladder pages landed as JSON, like those of ``LadderResponses``."""

    def __init__(self, spark: SparkSession, landing: str):
        documents = spark.read.schema(f"{DOCUMENT}, page_no bigint").option("basePath", landing).json(landing)
        times = (spark.read.schema("page_no bigint, fetched_at timestamp_ntz, landed_at timestamp")
                 .parquet(fetch_times_path(landing)).groupBy("page_no").agg(F.max_by("fetched_at", "landed_at").alias("fetched_at")))
        self.documents = documents.join(times, "page_no")

    @cached_property
    def stats_candidates(self) -> DataFrame:
        return _with_lineage(self.documents.select(*RESPONSE_KEY, F.inline("leaderboardStats")))

    @cached_property
    def member_candidates(self) -> DataFrame:
        groups = self.documents.select(*RESPONSE_KEY, F.inline("statGroups"))
        return _with_lineage(groups.select(*RESPONSE_KEY, "id", F.col("name").alias("group_name"), "type",
                                           F.inline("members")))


def typed_pages(pages: DataFrame | LadderResponses | LandedPages) -> LadderResponses | LandedPages:
    """Responses as fetched are validated and typed; others already are."""
    return LadderResponses(pages) if isinstance(pages, DataFrame) else pages


def landed_documents(responses: LadderResponses) -> DataFrame:
    """The conformed document of each landed page: ``page_no, fetched_at, document``.

    A document holds only the declared fields, absent optional ones as NULL, with
    elements in their original order. Each page is bounded by the endpoint's page
    size, so gathering its elements stays small.
    """
    parsed, landed = responses.parsed, responses.landed
    stats = responses.typed_stats.join(landed, RESPONSE_KEY, "left_semi")
    members = responses.typed_members.join(landed, RESPONSE_KEY, "left_semi")
    groups = group_rows(parsed).join(landed, RESPONSE_KEY, "left_semi").select(
        *RESPONSE_KEY, "gi",
        F.expr(J.long_sql(_v("id"), _t("id"))).alias("id"),
        F.expr(J.text_sql(_v("name"), _t("name"))).alias("name"),
        F.expr(J.long_sql(_v("type"), _t("type"))).alias("type"))
    member_struct = F.struct("profile_id", "name", "alias", "personal_statgroup_id", "xp",
                             "level", "leaderboardregion_id", "country")
    per_group = (members.groupBy(*RESPONSE_KEY, "gi")
                 .agg(F.array_sort(F.collect_list(F.struct("mi", member_struct.alias("v"))))
                      .alias("_m"))
                 .select(*RESPONSE_KEY, "gi", F.transform("_m", lambda x: x["v"]).alias("members")))
    groups = groups.join(per_group, RESPONSE_KEY + ["gi"], "left").withColumn(
        "members", F.coalesce("members", F.array().cast(per_group.schema["members"].dataType)))
    group_list = (groups.groupBy(*RESPONSE_KEY)
                  .agg(F.array_sort(F.collect_list(F.struct(
                      "gi", F.struct("id", "name", "type", "members").alias("v")))).alias("_g")))
    stat_list = (stats.groupBy(*RESPONSE_KEY)
                 .agg(F.array_sort(F.collect_list(F.struct(
                     "si", F.struct(*[n for n, _, _ in STAT_FIELDS]).alias("v")))).alias("_s")))
    docs = landed.join(group_list, RESPONSE_KEY, "left").join(stat_list, RESPONSE_KEY, "left")
    g_type = group_list.schema["_g"].dataType
    s_type = stat_list.schema["_s"].dataType
    return docs.select(*RESPONSE_KEY, F.struct(
        F.transform(F.coalesce("_g", F.array().cast(g_type)), lambda x: x["v"]).alias("statGroups"),
        F.transform(F.coalesce("_s", F.array().cast(s_type)), lambda x: x["v"])
        .alias("leaderboardStats")).alias("document"))
