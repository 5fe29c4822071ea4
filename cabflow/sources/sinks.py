"""Typed loads and table sinks.

* ``bind_by_name`` binds a batch to a declared schema by column name.
* ``split_valid`` separates rows that break a NOT NULL schema into a
  quarantine DataFrame that names the first offending column.
* ``write_batch`` appends one load batch to a partitioned table idempotently:
  the batch id is a partition level, and the write replaces only its own
  partitions, so a rerun of a stopped load leaves the batch written once.
* ``replace_table`` / ``read_current`` give whole-table replacement without
  a transaction log: each replacement is a new ``version=`` folder written
  next to the old one, and one row in a small manifest publishes it once it is
  complete.  A failed or unfinished replacement stays invisible, and an empty
  table replaces a full one like any other.
"""

from __future__ import annotations

import json
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the checkpoint folder and read back, so that it is computed once."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bind_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name, cast to their declared types.

    Extra input columns are dropped; a missing declared column raises.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"input lacks declared columns: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def first_null_column(schema: T.StructType, columns: list[str] | None = None):
    """Name of the first NULL column in declared order, or NULL when none is."""
    names = columns or [f.name for f in schema.fields if not f.nullable]
    return F.coalesce(*[F.when(F.col(n).isNull(), F.lit(n)) for n in names],
                      F.lit(None).cast("string"))


def split_valid(df: DataFrame, schema: T.StructType,
                reason_col: str = "null_column") -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined): quarantined rows carry their first NULL column.

    Both sides come from one tagged projection, so every input row lands in
    exactly one of them.
    """
    tagged = bind_by_name(df, schema).withColumn(reason_col, first_null_column(schema))
    accepted = tagged.where(F.col(reason_col).isNull()).drop(reason_col)
    quarantined = tagged.where(F.col(reason_col).isNotNull())
    return accepted, quarantined


def create_table(spark: SparkSession, path: str, schema: T.StructType,
                 partition_by: list[str] | None = None) -> None:
    """Declare an empty typed table; does nothing when the path exists."""
    writer = spark.createDataFrame([], schema).write.mode("ignore")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_batch(df: DataFrame, path: str, partition_cols: list[str], batch_col: str,
                batch_id, sort_cols: list[str] | None = None, repartition: bool = True) -> None:
    """Append one batch to a partitioned table, replacing only its own partitions.

    The table is partitioned by ``partition_cols`` and then by ``batch_col``.
    Rows are range-partitioned on the partition and sort keys before the
    write, so each task writes a contiguous, sorted run of one partition and a
    large month never lands on a single task.  ``repartition=False`` is for
    rows that already lie in such ranges.
    """
    keys = list(partition_cols) + list(sort_cols or [])
    out = df.withColumn(batch_col, F.lit(batch_id))
    if keys:
        ranged = out.repartitionByRange(*[F.col(k) for k in keys]) if repartition else out
        out = ranged.sortWithinPartitions(*keys)
    (out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols, batch_col)
        .parquet(path))


def read_batches(spark: SparkSession, path: str, schema: T.StructType, partition_fields: str) -> DataFrame:
    """A table of batches by its declared schema, so one without any row can be read."""
    whole = T.StructType(schema.fields + T.StructType.fromDDL(partition_fields).fields)
    nullable = T.StructType([T.StructField(f.name, f.dataType, True) for f in whole.fields])
    return spark.read.schema(nullable).parquet(path)


MANIFEST_SCHEMA = "version long, table_schema string"


def _published(spark: SparkSession, path: str):
    """The newest manifest row of a replaceable table, or None."""
    try:
        return (spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/manifest")
                .orderBy(F.desc("version")).first())
    except AnalysisException as exc:  # nothing was published yet
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise


def current_version(spark: SparkSession, path: str) -> int | None:
    newest = _published(spark, path)
    return newest["version"] if newest else None


def read_version(spark: SparkSession, path: str, version: int, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{path}/version={version}")


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The latest published version of a replaceable table."""
    newest = _published(spark, path)
    if newest is None:
        raise FileNotFoundError(f"no committed version under {path}")
    return read_version(spark, path, newest["version"], T.StructType.fromJson(json.loads(newest["table_schema"])))


def write_version(df: DataFrame, path: str, sort_cols: list[str] | None = None,
                  partition_cols: list[str] | None = None) -> int:
    """Write ``df`` as a version that readers do not see yet; returns its id."""
    version = max(int(time.time() * 1000), (current_version(df.sparkSession, path) or 0) + 1)
    out = df
    if sort_cols:
        out = out.repartitionByRange(*[F.col(c) for c in sort_cols]).sortWithinPartitions(*sort_cols)
    writer = out.write.mode("errorifexists")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(f"{path}/version={version}")
    return version


def publish_version(spark: SparkSession, path: str, version: int, schema: T.StructType) -> None:
    """Make a completely written version the current one."""
    (spark.range(1).select(F.lit(version).cast("long").alias("version"), F.lit(schema.json()).alias("table_schema"))
     .coalesce(1).write.mode("append").parquet(f"{path}/manifest"))


def replace_table(df: DataFrame, path: str, sort_cols: list[str] | None = None,
                  partition_cols: list[str] | None = None) -> int:
    """Write ``df`` as the new current version of the table and return its id.

    If the write fails, no new version becomes visible and readers keep the
    previous one.
    """
    version = write_version(df, path, sort_cols, partition_cols)
    publish_version(df.sparkSession, path, version, df.schema)
    return version
