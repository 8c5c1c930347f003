"""Ingests that run more than once: new files only, restart after a stop, replay of rejects.

All three keep their state in folders next to the table (a manifest of
ingested files, a log of committed work units) and write each piece of
output into a partition named after the run or unit that made it.  A
partition is recorded in the manifest or log only after it is written, and
readers take recorded partitions only, so a run that stops part-way is
repeated without duplicates: half-written partitions are either written
again whole or never read.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import routing
from quarry.plans.ingest import review_routed
from quarry.schemas import LINE_SCHEMA, REVIEW, LoadSchema
from quarry.session import path_exists, scratch_path
from quarry.sources.tables import read_id_lines, read_lines

CUTOFF = "2022-07-01 00:00:00Z"


def _write_partitions(frame: DataFrame, path: str, by: list[str], fmt: str = "parquet") -> None:
    """Write ``frame`` partitioned by ``by``, replacing only the partitions it holds."""
    (
        frame.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .format(fmt)
        .save(path)
    )


def read_stored(spark: SparkSession, path: str, schema: LoadSchema, partitions: str) -> DataFrame:
    """Stored rows with their partition columns; also readable while no row is stored."""
    return spark.read.schema(f"{schema.struct().toDDL()}, {partitions}").parquet(path)


# New files only -------------------------------------------------------------

def run_incremental_ingest(
    routed_for: Callable[[DataFrame], DataFrame], lines: DataFrame, schema: LoadSchema, table_dir: str, reject_dir: str, manifest_dir: str
) -> str | None:
    """Ingest the files of ``lines`` not yet in the manifest; returns the run id, or None if none.

    The run id is derived from the new file names, so a rerun after a stop
    rewrites the same partitions.  Rejects go to ``reject_dir/run=<id>``,
    rows to ``table_dir/run=<id>``, then the files enter the manifest.
    """
    spark = lines.sparkSession
    files = lines.select("src_file").distinct()
    if path_exists(spark, manifest_dir):
        files = files.join(spark.read.parquet(manifest_dir).select("src_file"), "src_file", "left_anti")
    # The run id is an order-free hash of the new file names, computed on the
    # executors: a rerun over the same new files gets the same id.
    summary = files.agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.xxhash64("src_file").cast("decimal(38,0)")).alias("h1"),
        F.sum(F.xxhash64(F.concat(F.lit("#"), "src_file")).cast("decimal(38,0)")).alias("h2"),
    ).first()
    if summary["files"] == 0:
        return None
    run_id = hashlib.sha1(f"{summary['files']}:{summary['h1']}:{summary['h2']}".encode()).hexdigest()[:16]
    fresh = lines.join(files, "src_file", "left_semi")
    routed = routed_for(fresh).persist()
    _write_partitions(routing.rejects(routed).select("route", "value").withColumn("run", F.lit(run_id)), reject_dir, ["run", "route"], "text")
    _write_partitions(routing.accepted_rows(routed, schema).withColumn("run", F.lit(run_id)), table_dir, ["run"])
    fresh.select("src_file").distinct().withColumn("run", F.lit(run_id)).write.mode("append").parquet(manifest_dir)
    routed.unpersist()
    return run_id


def committed_rows(spark: SparkSession, table_dir: str, manifest_dir: str, schema: LoadSchema) -> DataFrame:
    """Rows of runs recorded in the manifest (partitions of unrecorded runs are ignored)."""
    runs = spark.read.parquet(manifest_dir).select("run").distinct()
    return read_stored(spark, table_dir, schema, "run string").join(runs, "run", "left_semi").select(*schema.names, "run")


def unread_files(spark: SparkSession, landing: str, manifest_dir: str) -> list[str]:
    """Paths of the landed Parquet files that no recorded run has read; no file is opened."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(landing).select("path")
    if path_exists(spark, f"{manifest_dir}/paths"):
        files = files.join(spark.read.schema("path string").parquet(f"{manifest_dir}/paths"), "path", "left_anti")
    return [row.path for row in files.orderBy("path").collect()]


def run_landed_ingest(
    spark: SparkSession,
    landing: str,
    routed_for: Callable[[DataFrame], DataFrame],
    schema: LoadSchema,
    table_dir: str,
    reject_dir: str,
    manifest_dir: str,
) -> str | None:
    """Ingest the files that landed in a folder since the last run; returns the run id, or None if none.

    Landed files are Parquet with the columns of a line table, each source file whole in one
    of them.  Files read before are listed but not opened, so a run's work grows with what is
    new.  A source file that lands again under another path is left out by its name.  Only
    the paths of new files come to the driver.
    """
    paths = unread_files(spark, landing, manifest_dir)
    if not paths:
        return None
    lines = spark.read.schema(LINE_SCHEMA).parquet(*paths)
    run = run_incremental_ingest(routed_for, lines, schema, table_dir, reject_dir, f"{manifest_dir}/files")
    spark.createDataFrame([(path,) for path in paths], "path string").write.mode("append").parquet(f"{manifest_dir}/paths")
    return run


# Restartable ---------------------------------------------------------------

def run_restartable_ingest(
    routed_for: Callable[[DataFrame], DataFrame],
    lines: DataFrame,
    schema: LoadSchema,
    table_dir: str,
    reject_dir: str,
    log_dir: str,
    units: int = 16,
    units_per_step: int = 4,
    max_steps: int | None = None,
) -> bool:
    """Ingest in work units (lines grouped by a hash of their file); resume after a stop.

    ``routed_for`` routes the lines of a step, so every line is parsed once
    however many steps there are.  Each step writes the rows and rejects of a few units into new partitions
    ``unit=<u>/attempt=<a>`` and then records the (unit, attempt) pairs in
    the log.  Readers take only logged pairs, so whatever a stopped attempt
    left behind is never read.  A restart with the same arguments skips
    logged units and redoes the rest.  Returns True when every unit is done;
    ``max_steps`` stops early on purpose.
    """
    spark = lines.sparkSession
    done = set()
    if path_exists(spark, log_dir):
        done = {r.unit for r in spark.read.parquet(log_dir).select("unit").distinct().collect()}
    todo = [u for u in range(units) if u not in done]
    unit = F.pmod(F.xxhash64("src_file"), F.lit(units)).cast("int")
    steps = [todo[i : i + units_per_step] for i in range(0, len(todo), units_per_step)]
    for n, step in enumerate(steps):
        if max_steps is not None and n >= max_steps:
            return False
        attempt = uuid.uuid4().hex
        routed = routed_for(lines.where(unit.isin(step))).persist()
        part = routed.withColumns({"unit": unit, "attempt": F.lit(attempt)})
        rejected = part.where(F.col("route") != routing.ACCEPTED).select("route", "value", "unit", "attempt")
        rejected.write.mode("append").partitionBy("unit", "attempt", "route").text(reject_dir)
        accepted = routing.accepted_rows(part, schema, keep=("unit", "attempt"))
        accepted.write.mode("append").partitionBy("unit", "attempt").parquet(table_dir)
        routed.unpersist()
        log = spark.createDataFrame([(u, attempt) for u in step], "unit int, attempt string")
        log.write.mode("append").parquet(log_dir)
    return True


def _logged(spark: SparkSession, frame: DataFrame, log_dir: str) -> DataFrame:
    return frame.join(spark.read.parquet(log_dir), ["unit", "attempt"], "left_semi")


def restartable_table(spark: SparkSession, table_dir: str, log_dir: str, schema: LoadSchema) -> DataFrame:
    """Rows written by logged (unit, attempt) pairs only."""
    return _logged(spark, read_stored(spark, table_dir, schema, "unit int, attempt string"), log_dir).select(*schema.names)


def restartable_rejects(spark: SparkSession, reject_dir: str, log_dir: str) -> DataFrame:
    """Rejected lines (``route, value``) written by logged (unit, attempt) pairs only."""
    return _logged(spark, spark.read.text(reject_dir), log_dir).select("route", "value")


def ingest_reviews_restartable(spark: SparkSession, base_dir: str) -> DataFrame:
    """The review ingest stopped after its first step and restarted: the final table."""
    ids = read_id_lines(spark, base_dir, "business")
    root = scratch_path(spark, "reviews-restartable")
    args = (lambda lines: review_routed(lines, ids), read_lines(spark, base_dir, "review"), REVIEW, f"{root}/table", f"{root}/rejects", f"{root}/log")
    run_restartable_ingest(*args, max_steps=1)
    run_restartable_ingest(*args)
    return restartable_table(spark, f"{root}/table", f"{root}/log", REVIEW)


# Replay of rejects ---------------------------------------------------------

def replay_rejects(
    spark: SparkSession,
    reject_dir: str,
    route: str,
    ids: DataFrame,
    table_dir: str,
    replay_reject_dir: str,
    run: str = "replay",
) -> DataFrame:
    """Route stored rejects of ``route`` again against ``ids``; add the accepted rows to the table.

    The rows go to the table's partition ``run=<run>`` (replaced as a whole,
    so repeating a replay does not double them) and are returned.  Lines
    still not wanted, invalid or violating go to ``replay_reject_dir``; the
    source tables are not read again.
    """
    rejected = spark.read.text(f"{reject_dir.rstrip('/')}/route={route}").select(
        F.col("_metadata.file_path").alias("src_file"), F.lit(None).cast("timestamp").alias("file_time"), F.lit(None).cast("long").alias("line_no"), "value"
    )
    routed = review_routed(rejected, ids).persist()
    _write_partitions(routing.rejects(routed).select("route", "value").withColumn("run", F.lit(run)), replay_reject_dir, ["run", "route"], "text")
    _write_partitions(routing.accepted_rows(routed, REVIEW).withColumn("run", F.lit(run)), table_dir, ["run"])
    routed.unpersist()
    return read_stored(spark, table_dir, REVIEW, "run string").where(F.col("run") == run).select(*REVIEW.names)


def replay_not_wanted_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review ingest with the id lists known before 2022-07-01, then a replay with all lists.

    Returns the rows the replay appends (rejected as not wanted at first,
    now wanted, valid and schema-conforming).
    """
    root = scratch_path(spark, "reviews-replay")
    table, rejects, replay = f"{root}/table", f"{root}/rejects", f"{root}/replay-rejects"
    all_ids = read_id_lines(spark, base_dir, "business")
    early_ids = all_ids.where(F.col("file_time") < F.lit(CUTOFF).cast("timestamp"))
    routed = review_routed(read_lines(spark, base_dir, "review"), early_ids).persist()
    routing.rejects(routed).select("route", "value").write.mode("overwrite").partitionBy("route").text(rejects)
    _write_partitions(routing.accepted_rows(routed, REVIEW).withColumn("run", F.lit("initial")), table, ["run"])
    routed.unpersist()
    if not path_exists(spark, f"{rejects}/route={routing.NOT_WANTED}"):
        return spark.createDataFrame([], REVIEW.struct())
    return replay_rejects(spark, rejects, routing.NOT_WANTED, all_ids, table, replay)
