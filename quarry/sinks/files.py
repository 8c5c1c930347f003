"""Writers: reject outputs, catalog tables and CSV or plain text exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.shaping import with_header_per_file
from quarry.schemas import LoadSchema


def write_rejects(rejected: DataFrame, reject_dir: str, mode: str = "append") -> None:
    """Write rejected lines unchanged as text, one folder per route (``route=<name>``)."""
    rejected.select("route", "value").write.mode(mode).partitionBy("route").text(reject_dir)


def append_table(
    rows: DataFrame, table: str, schema: LoadSchema, fmt: str = "parquet", options: dict[str, str] | None = None
) -> None:
    """Append typed rows to a catalog table, creating it from ``schema`` if absent.

    ``fmt`` is the format of a new table; ``options`` are passed to the writer.  A rerun
    appends the same rows again.
    """
    spark = rows.sparkSession
    ordered = rows.select(*[F.col(c.name).cast(c.spark_type) for c in schema.columns])
    if not spark.catalog.tableExists(table):
        spark.createDataFrame([], schema.struct()).write.format(fmt).options(**(options or {})).saveAsTable(table)
    ordered.write.options(**(options or {})).mode("append").insertInto(table)


def write_records(records: DataFrame, path: str, header: str, mode: str = "overwrite") -> None:
    """Write one text record per row, every output file starting with ``header``."""
    with_header_per_file(records.select("record"), header).write.mode(mode).text(path)


def read_csv_records(spark: SparkSession, path: str, n_columns: int) -> DataFrame:
    """Records of RFC 4180 CSV files (header line included), re-rendered exactly.

    The files are parsed as CSV so that quoted line breaks stay inside their
    record; each record is rendered back with the same quoting rule, which
    reproduces its text when it was written by :func:`write_records`.
    """
    from quarry.functions.text import csv_cell

    names = [f"c{i}" for i in range(n_columns)]
    ddl = ", ".join(f"{n} string" for n in names)
    parsed = (
        spark.read.schema(ddl)
        .option("header", "false")
        .option("multiLine", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return parsed.select(F.concat_ws(",", *[csv_cell(F.col(n)) for n in names]).alias("record"))
