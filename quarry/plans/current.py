"""Current-state tables: one row per key from its last qualifying line.

Line order is ``(file_time, src_file, line_no)``.  The latest row per key is
a ``max_by`` aggregate, which Spark computes partially before the shuffle,
so a key holding a large share of all lines costs one row per map task, not
one task holding all its lines.

Merging into an existing table keeps each row's source position, unions the
table with the new rows and takes the latest per key again.  The result is a
new version folder of the table, written completely before it becomes
current, so a failed merge leaves the previous version in place; merging the
same input twice, or files in any split, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import routing
from quarry.plans.ingest import business_routed
from quarry.schemas import BUSINESS, REVIEW, USER, LoadSchema
from quarry.sources.tables import read_lines

ORDER = ("file_time", "src_file", "line_no")
POSITION = "_position"


def qualifying_rows(routed: DataFrame, schema: LoadSchema) -> DataFrame:
    """Accepted rows with the position of their source line (``_position`` struct)."""
    return routing.accepted_rows(routed, schema, keep=ORDER).select(
        F.struct(*ORDER).alias(POSITION), *schema.names
    )


def latest_per_key(rows: DataFrame, schema: LoadSchema, columns: tuple[str, ...] | None = None) -> DataFrame:
    """One row per ``schema.key``: the row whose ``_position`` is greatest.

    ``columns`` names the ones needed besides the key (all by default).  Only
    these are shuffled: Spark cannot leave fields out of the packed row itself.
    """
    names = [c for c in schema.names if c == schema.key or columns is None or c in columns]
    payload = F.struct(POSITION, *[c for c in names if c != schema.key])
    latest = rows.groupBy(schema.key).agg(F.max_by(payload, F.col(POSITION)).alias("_row"))
    return latest.select(schema.key, "_row.*").select(POSITION, *names)


def rows_of(dataset: str, lines: DataFrame) -> DataFrame:
    """Rows that ``business``, ``user`` or ``review`` lines bring to the current tables, with their line position.

    Businesses follow the ingest's rules, users need an id and reviews a non-empty one;
    id lists play no part.
    """
    if dataset == "business":
        return qualifying_rows(business_routed(lines), BUSINESS)
    if dataset == "user":
        return qualifying_rows(routing.route_by_id_presence(lines, "user_id", USER), USER)
    return qualifying_rows(routing.route_by_validity(lines, REVIEW), REVIEW).where(F.col("review_id") != "")


def business_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted business rows (ingest_business rules) with their line position."""
    return rows_of("business", read_lines(spark, base_dir, "business"))


def user_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """User rows with an extracted id, valid JSON and no breach of the user schema."""
    return rows_of("user", read_lines(spark, base_dir, "user"))


def review_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid, schema-conforming review rows with a non-empty review_id."""
    return rows_of("review", read_lines(spark, base_dir, "review"))


def upsert_business_latest(spark: SparkSession, base_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Current business table: one row per business_id from its last accepted line."""
    return latest_per_key(business_rows(spark, base_dir), BUSINESS, columns).drop(POSITION)


def upsert_users_latest(spark: SparkSession, base_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Current user table: one row per user_id from its last qualifying line."""
    return latest_per_key(user_rows(spark, base_dir), USER, columns).drop(POSITION)


def upsert_reviews_latest(spark: SparkSession, base_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Current review table: one row per review_id from its last qualifying line."""
    return latest_per_key(review_rows(spark, base_dir), REVIEW, columns).drop(POSITION)


def dedupe_review_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct review versions: copies per combination of the nine columns, and the first file."""
    rows = review_rows(spark, base_dir)
    return rows.groupBy(*REVIEW.names).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min_by(F.col(f"{POSITION}.src_file"), F.col(POSITION)).alias("first_file"),
    )


# Merging into a stored table ----------------------------------------------

def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the newest complete version of a stored table, or None."""
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return None
    done = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v") and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append(name)
    return f"{table_dir.rstrip('/')}/{max(done)}" if done else None


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    version = current_version(spark, table_dir)
    return spark.read.parquet(version) if version else None


def merge_latest(spark: SparkSession, new_rows: DataFrame, table_dir: str, schema: LoadSchema) -> DataFrame:
    """Merge rows with positions into the stored table: matched keys update, new keys insert.

    Returns the new current version.  Rows of the new input that are older
    than the stored row of their key change nothing.
    """
    previous = current_version(spark, table_dir)
    rows = new_rows.select(POSITION, *schema.names)
    if previous:
        rows = spark.read.parquet(previous).select(POSITION, *schema.names).unionByName(rows)
    number = int(previous.rsplit("/v", 1)[1]) + 1 if previous else 1
    target = f"{table_dir.rstrip('/')}/v{number:08d}"
    latest_per_key(rows, schema).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
