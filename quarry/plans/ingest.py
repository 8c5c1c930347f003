"""End-to-end ingests: route every raw line, load the accepted ones, quarantine the rest.

Each ingest is one routed DataFrame; the typed table and the reject outputs
are filters over it.  ``run_ingest`` writes both: the routed lines are staged in
the checkpoint folder, rejects are written first and the table is appended last, so a
retried reject write never duplicates table rows.  In strict mode a bad record
ends the load before anything is written.

Query functions take ``(spark, base_dir)`` where ``base_dir`` holds the raw
tables as Parquet, and return the accepted rows without writing anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import routing
from quarry.operators.numbering import numbered
from quarry.schemas import BUSINESS, REVIEW, USER, LoadSchema
from quarry.session import checkpoint_dir, scratch_path
from quarry.sinks.files import append_table, write_rejects
from quarry.sources.tables import read_id_lines, read_lines, wanted_ids


# Routed frames -------------------------------------------------------------

def business_routed(business_lines: DataFrame) -> DataFrame:
    """Business lines routed by state, JSON validity and the business schema."""
    return routing.route_by_state(business_lines, BUSINESS)


def id_routed(lines: DataFrame, id_lines_or_ids: DataFrame, field: str, schema: LoadSchema) -> DataFrame:
    """Lines routed by a wanted-id set; ``id_lines_or_ids`` is raw id-list lines or an ``id`` frame."""
    ids = id_lines_or_ids if "value" not in id_lines_or_ids.columns else wanted_ids(id_lines_or_ids)
    return routing.route_by_ids(lines, ids, field, schema)


def review_routed(review_lines: DataFrame, wanted: DataFrame) -> DataFrame:
    return id_routed(review_lines, wanted, "business_id", REVIEW)


def user_routed(user_lines: DataFrame, wanted: DataFrame) -> DataFrame:
    return id_routed(user_lines, wanted, "user_id", USER)


def routed_datasets(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The three ingests over the raw tables, against the id list tables."""
    return {
        "business": business_routed(read_lines(spark, base_dir, "business")),
        "review": review_routed(read_lines(spark, base_dir, "review"), read_id_lines(spark, base_dir, "business")),
        "user": user_routed(read_lines(spark, base_dir, "user"), read_id_lines(spark, base_dir, "user")),
    }


# Pipelines that write ------------------------------------------------------

class BadRecordError(ValueError):
    """A strict load met a line that it may not set aside; names the first one."""

    def __init__(self, route: str, src_file: str, line_no: int) -> None:
        super().__init__(f"{route} in {src_file}, line {line_no}; nothing was loaded")
        self.route, self.src_file, self.line_no = route, src_file, line_no


def first_bad_line(routed: DataFrame) -> BadRecordError | None:
    """The earliest line without a key or in breach of the schema, by file time, file and line."""
    bad = routed.where(F.col("route").isin(routing.MISSING_KEY, routing.SCHEMA_VIOLATION))
    first = bad.agg(F.min(F.struct("file_time", "src_file", "line_no", "route")).alias("line")).first()["line"]
    return BadRecordError(first.route, first.src_file, first.line_no) if first else None


def run_ingest(
    routed: DataFrame,
    schema: LoadSchema,
    table: str,
    reject_dir: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    on_error: str = "quarantine",
) -> DataFrame:
    """Write rejects per route to ``reject_dir``, then append accepted rows to ``table``.

    Returns the accepted rows.  The table is created from ``schema`` in format ``fmt``
    when absent, ``options`` go to the table's writer, and a rerun appends the same rows
    again.  With ``on_error="fail"`` a line that has no key or breaks the schema raises
    ``BadRecordError``, and neither table nor rejects are touched; other rejected lines
    stop nothing.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError(f"on_error is 'quarantine' or 'fail', not {on_error!r}")
    checkpoint_dir(routed.sparkSession)
    staged = routed.checkpoint()
    bad = first_bad_line(staged) if on_error == "fail" else None
    if bad:
        raise bad
    write_rejects(routing.rejects(staged), reject_dir)
    accepted = routing.accepted_rows(staged, schema)
    append_table(accepted, table, schema, fmt, options)
    return accepted


def run_business_ingest(spark: SparkSession, lines: DataFrame, table: str, reject_dir: str, **how: object) -> DataFrame:
    """Load valid, schema-conforming US business lines; quarantine the rest.

    ``how`` takes the last three arguments of ``run_ingest``.
    """
    return run_ingest(business_routed(lines), BUSINESS, table, reject_dir, **how)


def run_id_ingest(
    lines: DataFrame, ids: DataFrame, field: str, schema: LoadSchema, table: str, reject_dir: str, **how: object
) -> DataFrame:
    """Generic id-filtered load: key ``field``, load ``schema``, wanted ``ids``; ``how`` as above."""
    return run_ingest(id_routed(lines, ids, field, schema), schema, table, reject_dir, **how)


# Queries -------------------------------------------------------------------

def ingest_business(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted US business rows, typed by the business schema (one per line)."""
    routed = business_routed(read_lines(spark, base_dir, "business"))
    return routing.accepted_rows(routed, BUSINESS)


def ingest_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted review rows whose business is on the wanted business id lists."""
    routed = review_routed(read_lines(spark, base_dir, "review"), read_id_lines(spark, base_dir, "business"))
    return routing.accepted_rows(routed, REVIEW)


def ingest_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted user rows whose user_id is on the wanted user id lists."""
    routed = user_routed(read_lines(spark, base_dir, "user"), read_id_lines(spark, base_dir, "user"))
    return routing.accepted_rows(routed, USER)


def ingest_by_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Generic id-filtered load run as: reviews written by wanted users."""
    routed = id_routed(
        read_lines(spark, base_dir, "review"), read_id_lines(spark, base_dir, "user"), "user_id", REVIEW
    )
    return routing.accepted_rows(routed, REVIEW)


def rejected_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line the three ingests reject, unchanged, with dataset and route."""
    frames = [
        routing.rejects(routed).select(F.lit(name).alias("dataset"), "route", "src_file", "line_no", "value")
        for name, routed in routed_datasets(spark, base_dir).items()
    ]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def reject_samples_by_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct rejected text per dataset and route with its count and first place, numbered commonest first."""
    parts = [
        routing.rejects(routed).select(F.lit(name).alias("dataset"), "route", "file_time", "src_file", "line_no", "value")
        for name, routed in routed_datasets(spark, base_dir).items()
    ]
    lines = parts[0].unionByName(parts[1]).unionByName(parts[2])
    first = F.min(F.struct("file_time", "src_file", "line_no")).alias("first")
    texts = lines.groupBy("dataset", "route", "value").agg(F.count("*").alias("lines"), first)
    order = [F.desc("lines"), F.col("first"), F.col("value")]
    return numbered(texts, ["dataset", "route"], order, "example_no").select(
        "dataset", "route", F.col("example_no").cast("long"), "value", "lines", "first.src_file", "first.line_no"
    )


def route_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per dataset and route, accepted included; they sum to each table's rows."""
    frames = [
        routed.groupBy("route").agg(F.count(F.lit(1)).alias("lines")).select(
            F.lit(name).alias("dataset"), "route", "lines"
        )
        for name, routed in routed_datasets(spark, base_dir).items()
    ]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def rejects_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected lines per dataset, source file and route, to find the files that need fixing."""
    frames = [
        routing.rejects(routed).groupBy("src_file", "route").agg(F.count(F.lit(1)).alias("lines")).select(
            F.lit(name).alias("dataset"), "src_file", "route", "lines"
        )
        for name, routed in routed_datasets(spark, base_dir).items()
    ]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def ingest_us_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews of exactly the businesses the business ingest accepted."""
    us_ids = ingest_business(spark, base_dir).select(F.col("business_id").alias("id"))
    routed = review_routed(read_lines(spark, base_dir, "review"), us_ids)
    return routing.accepted_rows(routed, REVIEW)


def ingest_reviewers_of_us_businesses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles of the users who wrote accepted reviews of US businesses."""
    reviewer_ids = ingest_us_reviews(spark, base_dir).select(F.col("user_id").alias("id"))
    routed = user_routed(read_lines(spark, base_dir, "user"), reviewer_ids)
    return routing.accepted_rows(routed, USER)


def ingest_all_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load each dataset into a table of its own unless it holds a bad record: what was loaded, or the first bad line.

    A dataset that fails leaves its table as it was and doesn't touch the others.
    """
    root = scratch_path(spark, "strict")
    schemas = {"business": BUSINESS, "review": REVIEW, "user": USER}
    results = []
    for name, routed in routed_datasets(spark, base_dir).items():
        table = f"strict_{name}_{root.rsplit('-', 1)[1]}"
        options = {"path": f"{root}/{name}", "compression": "zstd"}
        try:
            run_ingest(routed, schemas[name], table, f"{root}/rejects/{name}", options=options, on_error="fail")
            results.append((name, True, spark.table(table).count(), None, None, None))
        except BadRecordError as bad:
            results.append((name, False, 0, bad.route, bad.src_file, bad.line_no))
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {table}")
    return spark.createDataFrame(
        results, "dataset string, loaded boolean, rows_appended long, route string, src_file string, line_no long"
    )
