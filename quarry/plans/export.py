"""CSV export of US businesses, and merging of its shards.

The export routes lines like the business ingest, except that the schema
check only rejects keys outside the 14 business columns.  Two dialects:
RFC 4180 (cells quoted when needed, the default) and the plain comma-joined
text some consumers expect byte for byte (never quoted, absent keys
shift later cells).
Every written file starts with the header line.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import routing
from quarry.operators.shaping import csv_header, csv_record, plain_record
from quarry.schemas import BUSINESS
from quarry.session import scratch_path
from quarry.sinks.files import read_csv_records, write_records, write_rejects
from quarry.sources.tables import read_lines

HEADER = csv_header(BUSINESS)


def export_routed(business_lines: DataFrame) -> DataFrame:
    """Business lines routed for export (schema check: unknown keys only)."""
    return routing.route_by_state(business_lines, BUSINESS, unknown_only=True)


def export_records(routed: DataFrame, dialect: str = "rfc4180") -> DataFrame:
    """One ``record`` per accepted line, in the given dialect (``rfc4180`` or ``plain``)."""
    render = csv_record if dialect == "rfc4180" else plain_record
    return routed.where(F.col("route") == routing.ACCEPTED).select(
        render(F.col("fields"), BUSINESS).alias("record")
    )


def run_business_export(
    business_lines: DataFrame, output: str, reject_dir: str, dialect: str = "rfc4180"
) -> None:
    """Write the export (one file per partition, each with the header) and the rejects."""
    routed = export_routed(business_lines).persist(StorageLevel.MEMORY_AND_DISK)
    write_rejects(routing.rejects(routed), reject_dir)
    write_records(export_records(routed, dialect), output, HEADER)
    routed.unpersist()


def merge_shards(spark: SparkSession, shards: str, output: str, files: int = 1) -> None:
    """Merge CSV shards into ``files`` files, each with exactly one header line.

    Shards are parsed as CSV (quoted line breaks stay in their record), the
    header record of every shard is dropped, and the records are spread over
    ``files`` partitions, each written as one file that starts with the header.
    Records are not changed.
    """
    records = read_csv_records(spark, shards, len(BUSINESS.columns))
    data = records.where(F.col("record") != HEADER)
    write_records(data.repartition(files), output, HEADER)


def export_business_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """RFC 4180 records of the 14 business columns for accepted US business lines."""
    return export_records(export_routed(read_lines(spark, base_dir, "business")), "rfc4180")


def export_business_csv_plain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plain comma-joined records (no quoting, absent keys shift cells left)."""
    return export_records(export_routed(read_lines(spark, base_dir, "business")), "plain")


def merge_csv_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export businesses as CSV shards, merge them into one file and read its records back.

    The result holds the header record once, then every data record once.
    """
    lines = read_lines(spark, base_dir, "business")
    run_dir = scratch_path(spark, "business-export")
    shards, merged = f"{run_dir}/shards", f"{run_dir}/merged"
    routed = export_routed(lines)
    write_records(export_records(routed, "rfc4180"), shards, HEADER)
    merge_shards(spark, shards, merged, files=1)
    return read_csv_records(spark, merged, len(BUSINESS.columns))
