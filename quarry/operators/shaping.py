"""Typed rows, schema checks and CSV records from parsed JSON members."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.json import member_as_double, member_as_string
from quarry.functions.text import csv_cell
from quarry.schemas import FLOAT64, LoadSchema


def typed_columns(fields: Column, schema: LoadSchema) -> list[Column]:
    """One column per schema field, from the last top-level value of its key.

    ``fields`` maps each top-level key to the ``struct<kind, text>`` of its
    last value (see :func:`quarry.functions.json.member_fields`).

    Numbers become doubles (integers past 2^53 round to the nearest double),
    strings are decoded, numbers and booleans in string columns keep their
    JSON text, objects and arrays become escaped compact JSON, and null,
    absent or unfit values give NULL.
    """
    out = []
    for col in schema.columns:
        m = fields[col.name]
        value = member_as_double(m) if col.type == FLOAT64 else member_as_string(m)
        out.append(value.alias(col.name))
    return out


def schema_breaches(fields: Column, schema: LoadSchema, unknown_only: bool = False) -> Column:
    """Every breach of ``schema`` in a line, as ``array<struct<key_name, reason>>``.

    ``missing``: a required column absent or null.  ``wrong_type``: a double
    column holding a non-number, or a string column holding a number or a
    boolean.  ``unknown``: a key outside the schema with a non-null last
    value.  With ``unknown_only`` only the last kind is checked.
    """
    names = F.array(*[F.lit(n) for n in schema.names])
    outside = F.map_filter(fields, lambda k, v: ~F.array_contains(names, k) & (v["kind"] != F.lit("null")))
    unknown = F.transform(
        F.map_keys(outside),
        lambda k: F.struct(k.alias("key_name"), F.lit("unknown").alias("reason")),
    )
    if unknown_only:
        return unknown
    per_column = []
    for col in schema.columns:
        kind = fields[col.name]["kind"]
        if col.type == FLOAT64:
            wrong = kind.isNotNull() & ~kind.isin("number", "null")
        else:
            wrong = kind.isin("number", "boolean")
        reason = F.when(wrong, F.lit("wrong_type"))
        if col.required:
            reason = F.when(kind.isNull() | (kind == "null"), F.lit("missing")).otherwise(reason)
        per_column.append(F.struct(F.lit(col.name).alias("key_name"), reason.alias("reason")))
    checked = F.filter(F.array(*per_column), lambda b: b["reason"].isNotNull())
    return F.concat(checked, unknown)


def csv_record(fields: Column, schema: LoadSchema) -> Column:
    """RFC 4180 record (no line ending) of the schema's columns in order.

    Cells: decoded strings, numbers as spelled in the input, ``true``/``false``,
    escaped compact JSON for nested values, empty for null or absent.
    """
    cells = [csv_cell(member_as_string(fields[n])) for n in schema.names]
    return F.concat_ws(",", *cells)


def plain_record(fields: Column, schema: LoadSchema) -> Column:
    """Comma-joined cells of the schema columns present in the line, never quoted.

    An absent key gives no cell, so later cells shift left; null gives an
    empty cell.
    """
    cells = []
    for n in schema.names:
        m = fields[n]
        cells.append(F.when(F.map_contains_key(fields, n), F.coalesce(member_as_string(m), F.lit(""))))
    return F.concat_ws(",", *cells)


def csv_header(schema: LoadSchema) -> str:
    return ",".join(schema.names)


def with_header_per_file(records: DataFrame, header: str, column: str = "record") -> DataFrame:
    """Put the header line before the records of every partition, empty ones included.

    Each partition becomes one output file, so every file starts with the header.
    """

    def headed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array([header])], names=[column])
        for batch in batches:
            yield pa.RecordBatch.from_arrays(batch.columns, names=[column])

    return records.select(column).mapInArrow(headed, f"{column} string")
