"""Routing of raw lines: every line gets exactly one route, the first that applies.

A routed frame keeps the input columns and adds ``valid``, ``route`` and
``fields`` (each top-level key with its last value), the last only for lines
that reach the JSON test.  The
accepted rows and each reject output are filters over that one frame.

State routing (business lines): ``undetermined`` (no state), ``non_us``,
``invalid``, ``schema_violation``, ``accepted``.

Id routing (review and user lines): ``missing_key`` (no id), ``not_wanted``,
``invalid``, ``schema_violation``, ``accepted``.

Routing comes before parsing, so a broken line is ``invalid`` only when its
state is US or its id is wanted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.json import is_json_object, json_members, mark_escapes, member_fields
from quarry.functions.text import extract_id, extract_state, state_route
from quarry.operators.shaping import schema_breaches, typed_columns
from quarry.schemas import US_STATE_CODES, LoadSchema

ACCEPTED = "accepted"
INVALID = "invalid"
SCHEMA_VIOLATION = "schema_violation"
NOT_WANTED = "not_wanted"
MISSING_KEY = "missing_key"
STATE_ROUTES = ("undetermined", "non_us", INVALID, SCHEMA_VIOLATION, ACCEPTED)
ID_ROUTES = (MISSING_KEY, NOT_WANTED, INVALID, SCHEMA_VIOLATION, ACCEPTED)


def with_validity(lines: DataFrame) -> DataFrame:
    """Add ``valid``: the line is exactly one JSON object (RFC 8259)."""
    return lines.withColumn("valid", is_json_object(F.col("value")))


def computed(frame: DataFrame) -> DataFrame:
    """Pass rows through a one-row generator so later steps read computed values.

    The optimizer moves filters below projections by copying each column's
    expression into the filter; for parsed JSON that would parse a line again
    for every reference.  Filters do not cross a generator's output, so
    everything after this point reads the values computed once per row.
    """
    return frame.select(F.inline(F.array(F.struct(*[F.col(c) for c in frame.columns]))))


def with_members(lines: DataFrame, only_when: Column | None = None) -> DataFrame:
    """Add ``valid``, ``members`` and ``fields`` (NULL unless valid and ``only_when`` holds)."""
    # The escaped text feeds both the validity test and the parse; as its own
    # column it is computed once per line.
    escaped = lines.withColumn("_escaped", mark_escapes(F.col("value")))
    valid = is_json_object(F.col("value"), F.col("_escaped"))
    if only_when is not None:
        valid = F.when(only_when, valid).otherwise(F.lit(False))
    parsed = escaped.withColumn("valid", valid).withColumn(
        "members", F.when(F.col("valid"), json_members(F.col("value"), F.col("_escaped")))
    )
    return computed(parsed.withColumn("fields", member_fields(F.col("members"))).drop("_escaped"))


def _finish_route(pre_route: Column, schema: LoadSchema, unknown_only: bool) -> list[Column]:
    """Route columns once the pre-parse route (NULL when passed) is known."""
    breaches = schema_breaches(F.col("fields"), schema, unknown_only=unknown_only)
    # A line Spark's reader cannot map (beyond its nesting or size limits) counts as invalid.
    route = (
        F.when(pre_route.isNotNull(), pre_route)
        .when(~F.col("valid") | F.col("fields").isNull(), F.lit(INVALID))
        .when(F.size(breaches) > 0, F.lit(SCHEMA_VIOLATION))
        .otherwise(F.lit(ACCEPTED))
    )
    return [route.alias("route")]


def route_by_state(
    lines: DataFrame,
    schema: LoadSchema,
    codes=US_STATE_CODES,
    unknown_only: bool = False,
) -> DataFrame:
    """Route business lines by the state code found in their raw text.

    ``unknown_only`` limits schema checks to keys outside the schema, as the
    CSV export does.
    """
    pre = lines.withColumn("state", extract_state(F.col("value"))).withColumn(
        "state_route", state_route(F.col("state"), codes)
    )
    pre_route = F.when(F.col("state_route") != "us", F.col("state_route"))
    parsed = with_members(pre, only_when=pre_route.isNull())
    return computed(parsed.select("*", *_finish_route(pre_route, schema, unknown_only)).drop("state_route", "members"))


def key_by_id(lines: DataFrame, field: str) -> DataFrame:
    """Pair each line with the id named by ``field`` in its raw text (``id``, NULL if none)."""
    return lines.withColumn("id", extract_id(F.col("value"), field))


def semi_join_ids(keyed: DataFrame, ids: DataFrame) -> DataFrame:
    """Keyed lines whose id is in ``ids`` (exact); repeated lines stay, repeated ids add nothing."""
    return keyed.join(ids.select("id").distinct(), "id", "left_semi")


def anti_join_ids(keyed: DataFrame, ids: DataFrame) -> DataFrame:
    """Keyed lines whose id is not in ``ids``; with an empty set, every line."""
    return keyed.join(ids.select("id").distinct(), "id", "left_anti")


def project_values(keyed: DataFrame) -> DataFrame:
    """Drop the key again, leaving the original line."""
    return keyed.select("value")


def mark_wanted(lines: DataFrame, wanted_ids: DataFrame, field: str) -> DataFrame:
    """Add ``id`` (extracted from raw text) and ``wanted`` (the id is in the set).

    ``wanted_ids`` has one column ``id``; it is made distinct here so that
    repeated wanted ids add no rows.  The join is an equi-join on the id;
    Spark broadcasts the set when it is small at run time and otherwise
    shuffles both sides, splitting skewed ids (adaptive execution).  With a second
    column ``since``, an id is wanted only in files that are no older.
    """
    keyed = key_by_id(lines, field)
    known = wanted_ids.where(F.col("id").isNotNull())
    if "since" in known.columns:
        ids = known.groupBy("id").agg(F.min("since").alias("since"))
        return keyed.join(ids, on="id", how="left").withColumn(
            "wanted", F.coalesce(F.col("since") <= F.col("file_time"), F.lit(False))
        ).drop("since")
    ids = known.select("id").distinct().withColumn("wanted", F.lit(True))
    return keyed.join(ids, on="id", how="left").withColumn("wanted", F.coalesce(F.col("wanted"), F.lit(False)))


def route_by_ids(lines: DataFrame, wanted_ids: DataFrame, field: str, schema: LoadSchema) -> DataFrame:
    """Route lines by whether the id named by ``field`` is in ``wanted_ids`` (exact match)."""
    marked = mark_wanted(lines, wanted_ids, field)
    pre_route = F.when(F.col("id").isNull(), F.lit(MISSING_KEY)).when(~F.col("wanted"), F.lit(NOT_WANTED))
    parsed = with_members(marked, only_when=pre_route.isNull())
    return computed(parsed.select("*", *_finish_route(pre_route, schema, unknown_only=False)).drop("members"))


def route_by_id_presence(lines: DataFrame, field: str, schema: LoadSchema) -> DataFrame:
    """Route lines with no id list: ``missing_key`` without an id, then JSON and schema checks."""
    keyed = lines.withColumn("id", extract_id(F.col("value"), field))
    pre_route = F.when(F.col("id").isNull(), F.lit(MISSING_KEY))
    parsed = with_members(keyed, only_when=pre_route.isNull())
    return computed(parsed.select("*", *_finish_route(pre_route, schema, unknown_only=False)).drop("members"))


def route_by_validity(lines: DataFrame, schema: LoadSchema) -> DataFrame:
    """Route lines by JSON validity and schema only (no key or state test)."""
    parsed = with_members(lines)
    return computed(
        parsed.select("*", *_finish_route(F.lit(None).cast("string"), schema, unknown_only=False)).drop("members")
    )


def accepted_rows(routed: DataFrame, schema: LoadSchema, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows of the accepted lines, one per line, repeats kept."""
    return routed.where(F.col("route") == ACCEPTED).select(
        *keep, *typed_columns(F.col("fields"), schema)
    )


def rejects(routed: DataFrame) -> DataFrame:
    """Rejected lines, unchanged, with their route."""
    return routed.where(F.col("route") != ACCEPTED).select("route", "src_file", "file_time", "line_no", "value")
