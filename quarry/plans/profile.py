"""Schema discovery over whole datasets, and its comparison with the load schemas.

Each valid line contributes one row per distinct top-level key (the last
value of a repeated key); one partial/final aggregate per dataset then
counts keys by JSON kind.  Types: boolean ``BOOL``, number ``FLOAT64``,
string, object or array ``STRING``; a key whose non-null values disagree,
or that is always null, is ``STRING``.  A key is ``REQUIRED`` when every
valid line gives it a non-null value, else ``NULLABLE``.  Invalid lines are
left out (and counted), never fatal.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.json import json_value_type
from quarry.operators.routing import with_members, with_validity
from quarry.schemas import LINE_TABLES, SCHEMAS, STRING
from quarry.session import checkpoint_dir
from quarry.sources.tables import read_lines

log = logging.getLogger(__name__)

_KIND_COLUMNS = {
    "null": "nulls",
    "string": "strings",
    "number": "numbers",
    "boolean": "booleans",
    "object": "objects",
    "array": "arrays",
}


def kind_counts(lines: DataFrame) -> DataFrame:
    """Per top-level key of valid lines: lines holding it, and how many hold each JSON kind.

    One pass: every line adds an entry without a name, which counts the line
    itself as valid or not, so a sample's key counts and line counts agree.
    """
    named = F.transform(F.map_entries("fields"), lambda e: F.struct(e["key"].alias("name"), e["value"]["kind"].alias("kind")))
    line = F.struct(F.lit(None).cast("string").alias("name"), F.when(F.col("valid"), "valid").otherwise("invalid").alias("kind"))
    entries = F.concat(F.when(F.col("valid"), named).otherwise(F.array().cast("array<struct<name:string,kind:string>>")), F.array(line))
    return with_members(lines).select(F.explode(entries).alias("e")).select("e.*").groupBy("name").agg(
        F.count(F.lit(1)).alias("present"),
        *[F.count_if(F.col("kind") == k).alias(c) for k, c in _KIND_COLUMNS.items()],
        F.count_if(F.col("kind") == "valid").alias("valid"),
        F.count_if(F.col("kind") == "invalid").alias("invalid"),
    )


def key_profile(counts: DataFrame) -> DataFrame:
    """The keys of each dataset's :func:`kind_counts`, with the dataset's number of valid lines."""
    everything = Window.partitionBy("dataset")  # one row per key
    valid = counts.withColumn("valid_lines", F.max("valid").over(everything))
    return valid.where(F.col("name").isNotNull()).drop("valid", "invalid")


def typed_profile(profile: DataFrame) -> DataFrame:
    """Add ``type`` and ``mode`` to a key profile."""
    kinds = [
        F.when(F.col("booleans") > 0, json_value_type(F.lit("boolean"))),
        F.when(F.col("numbers") > 0, json_value_type(F.lit("number"))),
        F.when((F.col("strings") + F.col("objects") + F.col("arrays")) > 0, json_value_type(F.lit("string"))),
    ]
    seen = F.array_compact(F.array(*kinds))
    type_ = F.when(F.size(seen) == 1, seen[0]).otherwise(F.lit(STRING))
    mode = F.when(F.col("present") - F.col("nulls") == F.col("valid_lines"), F.lit("REQUIRED")).otherwise(
        F.lit("NULLABLE")
    )
    return profile.withColumn("type", type_).withColumn("mode", mode)


def _counts(spark: SparkSession, base_dir: str, fraction: float | None = None) -> DataFrame:
    frames = []
    for name in LINE_TABLES:
        lines = read_lines(spark, base_dir, name)
        if fraction is not None:
            lines = lines.sample(fraction=fraction, seed=17)
        frames.append(kind_counts(lines).withColumn("dataset", F.lit(name)))
    return reduce(DataFrame.unionByName, frames)


def _per_dataset(spark: SparkSession, base_dir: str, fraction: float | None = None) -> DataFrame:
    return typed_profile(key_profile(_counts(spark, base_dir, fraction)))


def json_key_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each top-level key is present, null and of each JSON kind, per dataset."""
    return _per_dataset(spark, base_dir).select(
        "dataset", "name", "present", *_KIND_COLUMNS.values(), "valid_lines"
    )


def infer_column_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """The type all non-null values of each top-level key agree on, per dataset."""
    return _per_dataset(spark, base_dir).select("dataset", "name", "type")


def infer_column_modes(spark: SparkSession, base_dir: str) -> DataFrame:
    """REQUIRED when every valid line gives the key a non-null value, per dataset."""
    return _per_dataset(spark, base_dir).select("dataset", "name", "mode")


def discover_schemas(spark: SparkSession, base_dir: str) -> tuple[DataFrame, dict[str, int]]:
    """Each dataset's schema (``dataset, name, type, mode``) and its number of lines that are not valid.

    Both come from one pass over the lines, of which a row per key is kept.
    """
    checkpoint_dir(spark)
    counts = _counts(spark, base_dir).checkpoint()
    left_out = dict.fromkeys(LINE_TABLES, 0) | dict(counts.where("name IS NULL").select("dataset", "invalid").collect())
    return typed_profile(key_profile(counts)).select("dataset", "name", "type", "mode"), left_out


def infer_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column names, types and modes of each dataset, from all of its valid lines.

    How many lines were left out because they are not valid is logged per dataset.
    """
    schemas, left_out = discover_schemas(spark, base_dir)
    for dataset, lines in left_out.items():
        log.info("%s: %d lines are not valid", dataset, lines)
    return schemas


def infer_schema_sampled(spark: SparkSession, base_dir: str, fraction: float = 0.1) -> DataFrame:
    """Schema discovery from a random sample of lines: quick, and may miss rare keys or nulls."""
    return _per_dataset(spark, base_dir, fraction=fraction).select("dataset", "name", "type", "mode")


def declared_schemas(spark: SparkSession) -> DataFrame:
    """The load schemas as rows: dataset, name, declared_type, declared_mode."""
    rows = [
        (ds, c.name, c.type, "REQUIRED" if c.required else "NULLABLE")
        for ds, schema in SCHEMAS.items()
        for c in schema.columns
    ]
    return spark.createDataFrame(rows, "dataset string, name string, declared_type string, declared_mode string")


def schema_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every difference between discovered and declared schemas, one row per issue."""
    found = infer_schema(spark, base_dir).withColumnsRenamed({"type": "found_type", "mode": "found_mode"})
    both = found.join(declared_schemas(spark), on=["dataset", "name"], how="full")
    declared = F.col("declared_type").isNotNull()
    discovered = F.col("found_type").isNotNull()
    issues = F.array_compact(
        F.array(
            F.when(discovered & ~declared, F.lit("undeclared")),
            F.when(declared & ~discovered, F.lit("missing")),
            F.when(declared & discovered & (F.col("declared_type") != F.col("found_type")), F.lit("type")),
            F.when(
                declared
                & discovered
                & (F.col("declared_mode") == "REQUIRED")
                & (F.col("found_mode") == "NULLABLE"),
                F.lit("mode"),
            ),
        )
    )
    return both.select(
        "dataset",
        "name",
        F.explode(issues).alias("issue"),
        "declared_type",
        "found_type",
        "declared_mode",
        "found_mode",
    )
