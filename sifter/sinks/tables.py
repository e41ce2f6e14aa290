"""Idempotent table writers.

* Tickets are merged on ``(run_id, item_id)``: a left-anti join against the
  tickets that already exist (the tracker's table and earlier writes of this
  job) selects the new ones, which are appended. A rerun appends nothing.
  The anti-join assumes one writer per ticket table at a time.
* Run logs and reports are partitioned by ``run_id`` and written with dynamic
  partition overwrite, so rewriting a run replaces exactly its partitions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TICKET_COLUMNS = ["ticket_key", "run_id", "item_id", "title", "body", "type", "tags", "owned_by", "applies_to_part"]
TICKET_SCHEMA = (
    "ticket_key STRING, run_id BIGINT, item_id STRING, title STRING, body STRING, type STRING, "
    "tags ARRAY<STRUCT<id: STRING>>, owned_by ARRAY<STRING>, applies_to_part STRING"
)
LOG_SCHEMA = "item_id STRING, object_id STRING, body STRING, expires_at TIMESTAMP, run_id BIGINT"
REPORT_SCHEMA = "position INT, section STRING, body STRING, run_id BIGINT"


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if _path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def new_tickets(tickets: DataFrame, known: DataFrame | None) -> DataFrame:
    """One of ``tickets`` per (run_id, item_id), without those that ``known`` has."""
    new = tickets.select(*TICKET_COLUMNS)
    if known is not None:
        new = new.join(known.select("run_id", "item_id"), ["run_id", "item_id"], "left_anti")
    new = new.groupBy("run_id", "item_id").agg(F.min(F.struct(*[c for c in TICKET_COLUMNS if c not in ("run_id", "item_id")])).alias("t"))
    return new.select("run_id", "item_id", "t.*").select(*TICKET_COLUMNS)


def write_tickets(tickets: DataFrame, table_path: str, existing: DataFrame | None = None) -> DataFrame:
    """Append the tickets whose (run_id, item_id) is not yet in the table; return them.

    ``existing`` holds tickets created elsewhere (the tracker's own table); the
    table at ``table_path`` holds this job's earlier writes. Each call appends
    one batch folder, so the returned rows are exactly the ones appended by it.
    """
    spark = tickets.sparkSession
    known = read_or_empty(spark, table_path, TICKET_SCHEMA).select("run_id", "item_id")
    if existing is not None:
        known = known.unionByName(existing.select("run_id", "item_id"))
    new = new_tickets(tickets, known)
    batch = f"batch={uuid.uuid4().hex}"
    new.write.mode("append").parquet(f"{table_path}/{batch}")
    return spark.read.schema(TICKET_SCHEMA).parquet(f"{table_path}/{batch}")


def write_partitioned_by_run(rows: DataFrame, table_path: str, schema: str) -> None:
    """Overwrite exactly the ``run_id`` partitions present in ``rows``; others stay.

    Rows are first clustered by run, so that a run's partition gets one file in
    place of one for each task that happened to hold some of its rows. Only a run
    that is too large for a task is split. Opening a file takes longer than filling
    it for most runs, so runs are then dealt to all tasks, however small they are.
    A table that does not exist yet is simply appended to, which skips the staging
    and renaming that replacing partitions needs.
    """
    cols = [c.split()[0] for c in schema.split(", ")]
    spark = rows.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    clustered = rows.select(*cols).hint("rebalance", F.col("run_id")).withColumn("_piece", F.spark_partition_id())
    writer = clustered.repartition(tasks, "run_id", "_piece").drop("_piece").write.partitionBy("run_id")
    if _path_exists(spark, table_path):
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(table_path)
    else:
        writer.mode("append").parquet(table_path)


def replace_notices(entries: DataFrame, table_path: str, runs: DataFrame | None = None) -> None:
    """Replace the notices of the written runs.

    ``runs`` (run_id) are all runs written, also those that now have no notices.
    Such a run gets one row without a body, which takes the place of its earlier
    notices; `read_run_log` leaves it out.
    """
    if runs is not None:
        silent = runs.select("run_id").distinct().join(entries.select("run_id").distinct(), "run_id", "left_anti")
        entries = entries.unionByName(silent, allowMissingColumns=True)
    write_partitioned_by_run(entries, table_path, LOG_SCHEMA)


def write_run_log(entries: DataFrame, table_path: str, runs: DataFrame | None = None) -> DataFrame:
    """Replace the notices of the written runs (see `replace_notices`); return the whole log."""
    replace_notices(entries, table_path, runs)
    return read_run_log(entries.sparkSession, table_path)


def read_run_log(spark: SparkSession, table_path: str) -> DataFrame:
    """The notices of a run log."""
    return read_or_empty(spark, table_path, LOG_SCHEMA).where(F.col("body").isNotNull())


def write_run_report(sections: DataFrame, table_path: str) -> DataFrame:
    write_partitioned_by_run(sections, table_path, REPORT_SCHEMA)
    return read_run_report(sections.sparkSession, table_path)


def read_run_report(spark: SparkSession, table_path: str) -> DataFrame:
    return read_or_empty(spark, table_path, REPORT_SCHEMA)


def write_table(df: DataFrame, table_path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return the written table."""
    df.write.mode(mode).parquet(table_path)
    return df.sparkSession.read.schema(df.schema).parquet(table_path)
