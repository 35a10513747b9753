"""Writing tables: landings, full replacement and keyed upserts on plain Parquet.

Upserts (``merge_upsert``) rewrite only the partitions they touch: the merged rows
of those partitions are staged in a fresh folder of this run, then moved into the
table with a dynamic partition overwrite. It assumes a single writer per table and
is not atomic across partitions; plain Parquet has no transaction log.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ladderlake.session import cut_lineage


class SchemaChangeError(ValueError):
    """A batch's columns or types differ from the table it is written into."""


class DuplicateKeyError(ValueError):
    """A key repeated in a batch also exists in the target table."""


def land_partitioned(df: DataFrame, path: str, partition: str) -> None:
    """Write ``df`` partitioned by ``partition``; only the partitions present are replaced."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))


def land_json(df: DataFrame, path: str, key: str) -> None:
    """Write one JSON document per ``key`` value, replacing only the keys present.

    NULL fields are written explicitly, so every landed document has every declared field.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("ignoreNullFields", "false").partitionBy(key).json(path))


def replace_table(df: DataFrame, path: str, partition: str | None = None) -> None:
    """Full refresh: the table at ``path`` becomes exactly ``df``."""
    writer = df.write.mode("overwrite")
    if partition:
        writer = writer.partitionBy(partition)
    writer.parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model by name for SQL without storing it."""
    df.createOrReplaceTempView(name)
    return df


def update_where(df: DataFrame, predicate, assignments: dict, flag: str = "updated") -> DataFrame:
    """A conditional update that never inserts: matching rows take ``assignments``.

    ``flag`` marks the updated rows, so the number of rows affected is one count away.
    """
    hit = F.coalesce(predicate, F.lit(False))
    cols = [F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments
            else F.col(c) for c in df.columns]
    return df.select(*cols, hit.alias(flag))


def store_window(control: DataFrame, env: str, start: dt.date, end: dt.date, path: str) -> int:
    """Store the control table at ``path`` with a new load window for ``env``; return the rows updated."""
    updated = update_where(control, F.col("environment") == F.lit(env),
                           {"load_start_date": F.lit(start), "load_end_date": F.lit(end)})
    seen = Observation("load_window")
    replace_table(updated.observe(seen, F.count_if("updated").alias("rows")), path)
    return seen.get["rows"]


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path as it takes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def table_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _file_system(spark, path)
    return fs.exists(hadoop_path)


def _remove_staged(spark: SparkSession, staging: str) -> None:
    """Remove the folder that an upsert has just staged its rows in."""
    fs, hadoop_path = _file_system(spark, staging)
    fs.delete(hadoop_path, True)


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path``. A partitioned table without rows has no file to tell its schema;
    it is then empty with ``schema``."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.createDataFrame([], schema)


def check_schema(target: StructType, batch: StructType) -> None:
    """Raise ``SchemaChangeError`` unless both have the same column names and types."""
    t = [(f.name, f.dataType.simpleString()) for f in target.fields]
    b = [(f.name, f.dataType.simpleString()) for f in batch.fields]
    if sorted(t) != sorted(b):
        raise SchemaChangeError(f"schema change: table has {t}, batch has {b}")


def merge_upsert(spark: SparkSession, batch: DataFrame, path: str, key: str,
                 staging_root: str, partition: str | None = None) -> None:
    """Insert ``batch`` into the table at ``path``, replacing rows with a matching ``key``.

    The first write creates the table. Afterwards the schema must match exactly; NULL
    keys never match (they are always inserted); repeated new keys are all inserted;
    a repeated key that matches an existing row is an error.
    """
    if not table_exists(spark, path):
        replace_table(batch, path, partition)
        return
    target = read_stored(spark, path, batch.schema)
    check_schema(target.schema, batch.schema)
    batch = cut_lineage(batch.select(*target.columns))  # read several times below
    if batch.limit(1).count() == 0:
        return
    keys = batch.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    clash = keys.where(F.col("_n") > 1).join(target.select(key), key, "left_semi").limit(1)
    if clash.count():
        raise DuplicateKeyError(f"a repeated {key} in the batch matches an existing row")
    matched = target.join(keys.select(key), key, "left_semi")
    staging = os.path.join(staging_root, f"merge-{uuid.uuid4().hex[:12]}")
    if partition is None:
        merged = target.join(keys.select(key), key, "left_anti").unionByName(batch)
        merged.write.parquet(staging)
        spark.read.schema(merged.schema).parquet(staging).write.mode("overwrite").parquet(path)
        _remove_staged(spark, staging)
        return
    # The touched partitions are few (one per week); list them before anything is rewritten.
    touched_values = [r[partition] for r in
                      matched.select(partition).union(batch.select(partition)).distinct().collect()]
    touched = spark.createDataFrame([(v,) for v in touched_values],
                                    target.select(partition).schema)
    kept = (target.join(F.broadcast(touched.withColumnRenamed(partition, "_touched")),
                        F.col(partition).eqNullSafe(F.col("_touched")), "left_semi")
            .join(keys.select(key), key, "left_anti"))
    merged = kept.unionByName(batch)
    merged.write.partitionBy(partition).parquet(staging)
    staged = spark.read.schema(merged.schema).option("basePath", staging).parquet(staging)
    present = {r[partition] for r in staged.select(partition).distinct().collect()}
    land_partitioned(staged.select(*target.columns), path, partition)
    _remove_staged(spark, staging)
    for value in touched_values:
        if value not in present:  # every row of this partition moved to another one
            empty_partition(spark, path, partition, value)


def empty_partition(spark: SparkSession, path: str, partition: str, value) -> None:
    """Leave one partition of the table at ``path`` without rows."""
    columns = spark.read.parquet(path).drop(partition).schema
    folder = "__HIVE_DEFAULT_PARTITION__" if value is None else value
    spark.createDataFrame([], columns).write.mode("overwrite").parquet(os.path.join(path, f"{partition}={folder}"))
