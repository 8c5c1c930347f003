"""Per-line operators over the raw tables: validity, keys, typed values, records.

Every function here is a narrow transformation (no shuffle) except the id
list reads, which end in a distinct, and ``concat_lines``, which groups the
lines of one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.json import escape_nested, json_members, last_member
from quarry.functions.text import extract_id, extract_state, state_route
from quarry.operators.routing import with_members, with_validity
from quarry.operators.shaping import csv_record, schema_breaches, typed_columns
from quarry.schemas import LINE_TABLES, REVIEW, USER
from quarry.sources import tables


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def split_valid_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per line of every raw table: is it exactly one JSON object (RFC 8259)?"""
    return _union(
        [
            with_validity(tables.read_lines(spark, base_dir, name)).select(
                F.lit(name).alias("dataset"), "src_file", "line_no", "valid"
            )
            for name in LINE_TABLES
        ]
    )


def route_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """State code of each raw business line and its us / non_us / undetermined route."""
    lines = tables.read_lines(spark, base_dir, "business")
    state = extract_state(F.col("value"))
    return lines.select("src_file", "line_no", state.alias("state")).withColumn(
        "route", state_route(F.col("state"))
    )


def key_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Business and user ids that review lines name, found in the raw text."""
    lines = tables.read_lines(spark, base_dir, "review")
    return lines.select(
        "src_file",
        "line_no",
        extract_id(F.col("value"), "business_id").alias("business_id"),
        extract_id(F.col("value"), "user_id").alias("user_id"),
    )


def load_wanted_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct wanted ids of the business and user id lists."""
    return tables.load_wanted_ids(spark, base_dir)


def concat_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each business id list file as one text: its lines in order, each followed by LF."""
    lines = tables.read_id_lines(spark, base_dir, "business")
    return lines.groupBy("src_file").agg(
        F.expr("listagg(concat(value, '\n'), '') WITHIN GROUP (ORDER BY line_no)").alias("text")
    )


def _valid_members(lines: DataFrame) -> DataFrame:
    return with_members(lines).where(F.col("valid"))


def flatten_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid review line as one typed row of the review columns."""
    parsed = _valid_members(tables.read_lines(spark, base_dir, "review"))
    return parsed.select("src_file", "line_no", *typed_columns(F.col("fields"), REVIEW))


def enforce_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every breach of the review schema in valid review lines, one row per key."""
    parsed = _valid_members(tables.read_lines(spark, base_dir, "review"))
    breaches = parsed.select("src_file", "line_no", F.explode(schema_breaches(F.col("fields"), REVIEW)).alias("b"))
    return breaches.select("src_file", "line_no", F.col("b.key_name").alias("key_name"), F.col("b.reason").alias("reason"))


def _nested_or_string(member) -> F.Column:
    kind = member["kind"]
    return (
        F.when(kind.isin("object", "array"), escape_nested(member["text"]))
        .when(kind == "string", member["text"])
    )


def escape_nested_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attributes and hours of valid business lines as the escaped compact text the table stores."""
    parsed = _valid_members(tables.read_lines(spark, base_dir, "business"))
    fields = F.col("fields")
    return parsed.select(
        "src_file",
        "line_no",
        _nested_or_string(fields["attributes"]).alias("attributes"),
        _nested_or_string(fields["hours"]).alias("hours"),
    )


def json_to_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid user line as one RFC 4180 record of the 22 user columns."""
    parsed = _valid_members(tables.read_lines(spark, base_dir, "user"))
    return parsed.select("src_file", "line_no", csv_record(F.col("fields"), USER).alias("record"))


def repeated_key_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid lines with a top-level key given more than once: count and last value's JSON text."""
    frames = []
    for name in LINE_TABLES:
        lines = with_members(tables.read_lines(spark, base_dir, name)).where(F.col("valid"))
        keys = F.transform(F.col("members"), lambda m: m["key"])
        has_repeat = F.size(keys) > F.size(F.array_distinct(keys))
        repeated = lines.where(has_repeat).select(
            "src_file", "line_no", json_members(F.col("value"), json_text=True).alias("members")
        )
        per_key = repeated.select(
            "src_file", "line_no", "members", F.explode(F.array_distinct(F.transform(F.col("members"), lambda m: m["key"]))).alias("key_name")
        )
        occurrences = F.size(F.filter(F.col("members"), lambda m: m["key"] == F.col("key_name")))
        frames.append(
            per_key.select(
                F.lit(name).alias("dataset"),
                "src_file",
                "line_no",
                "key_name",
                occurrences.cast("int").alias("occurrences"),
                last_member(F.col("members"), F.col("key_name"))["text"].alias("last_value"),
            ).where(F.col("occurrences") > 1)
        )
    return _union(frames)


# Equivalent SQL (DuckDB, tables as views under their names) for the queries
# above that need no JSON parsing; the tests compare the Spark results with it.

ROUTE_BY_STATE_SQL = r"""
SELECT src_file, line_no, state,
       CASE WHEN state IS NULL THEN 'undetermined'
            WHEN upper(state) IN ('AK','AL','AR','AZ','CA','CO','CT','DC','DE','FL','GA','GU','HI','IA',
                                  'ID','IL','IN','KS','KY','LA','MA','MD','ME','MH','MI','MN','MO','MS',
                                  'MT','NC','ND','NE','NH','NJ','NM','NV','NY','OH','OK','OR','PA','PR',
                                  'PW','RI','SC','SD','TN','TX','UT','VA','VI','VT','WA','WI','WV','WY')
            THEN 'us' ELSE 'non_us' END AS route
FROM (SELECT src_file, line_no,
             nullif(regexp_extract(value, '"state"\s*:\s*"([A-Za-z0-9_]+)"', 1), '') AS state
      FROM business_lines)
"""

KEY_BY_ID_SQL = r"""
SELECT src_file, line_no,
       nullif(regexp_extract(value, '"business_id"\s*:\s*"([A-Za-z0-9_\-]+)"', 1), '') AS business_id,
       nullif(regexp_extract(value, '"user_id"\s*:\s*"([A-Za-z0-9_\-]+)"', 1), '') AS user_id
FROM review_lines
"""

LOAD_WANTED_IDS_SQL = r"""
SELECT DISTINCT list, id FROM (
  SELECT 'business' AS list, regexp_replace(regexp_replace(value, '^\x{FEFF}', ''), '\r$', '') AS id
  FROM business_id_files
  UNION ALL
  SELECT 'user' AS list, regexp_replace(regexp_replace(value, '^\x{FEFF}', ''), '\r$', '') AS id
  FROM user_id_files)
WHERE id <> ''
"""

CONCAT_LINES_SQL = r"""
SELECT src_file, string_agg(value || chr(10), '' ORDER BY line_no) AS text
FROM business_id_files GROUP BY src_file
"""
