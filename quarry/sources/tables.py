"""Readers for landed line tables and id lists.

Every raw table holds one row per line of a landed file:
``src_file, file_time, line_no, value``.  Tables are read lazily from
Parquet so that column pruning and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import id_list_entry
from quarry.schemas import ID_LIST_TABLES, LINE_TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_lines(spark: SparkSession, base_dir: str, dataset: str) -> DataFrame:
    """Raw lines of ``business``, ``review`` or ``user``.

    A table stored as one row group is read by a single task.  Callers with such
    tables can set ``quarry.read.partitions`` in the session to deal the lines to
    that many tasks before they are parsed; by default lines stay where they are.
    """
    lines = read_table(spark, base_dir, LINE_TABLES[dataset])
    partitions = spark.conf.get("quarry.read.partitions", None)
    return lines.repartition(int(partitions)) if partitions else lines


def read_id_lines(spark: SparkSession, base_dir: str, id_list: str) -> DataFrame:
    """Raw lines of the ``business`` or ``user`` id list files."""
    return read_table(spark, base_dir, ID_LIST_TABLES[id_list])


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files (globs and compressed files allowed) as a line table.

    Gives ``src_file, file_time, line_no, value``; an empty match is an
    error.  Lines end at LF; a CR before it stays in ``value``.  Spark's line
    reader drops a byte-order mark at the very start of a file.  Line
    numbers are computed without moving lines: each file split is read by
    one task in order, so a line's number is the count of lines in earlier
    splits of its file (a running sum over one row per split) plus its
    position within its split.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("src_file"),
        F.col("_metadata.file_modification_time").alias("file_time"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value"),
    )
    blocks = raw.groupBy("src_file", "_block").agg(F.count(F.lit(1)).alias("_lines"), F.min("_row").alias("_first"))
    before = F.sum("_lines").over(
        Window.partitionBy("src_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = blocks.select("src_file", "_block", "_first", F.coalesce(before, F.lit(0)).alias("_before"))
    numbered = raw.join(offsets, ["src_file", "_block"])
    return numbered.select(
        "src_file",
        "file_time",
        (F.col("_before") + F.col("_row") - F.col("_first") + 1).alias("line_no"),
        "value",
    )


def wanted_ids(id_lines: DataFrame) -> DataFrame:
    """Distinct non-empty ids of id-list lines (``id`` column).

    Each line is one id with one leading byte-order mark and one trailing
    carriage return removed; nothing else is trimmed, folded or unquoted.
    The distinct is a partial then final aggregate, so repeats collapse
    before the shuffle.
    """
    ids = id_lines.select(id_list_entry(F.col("value")).alias("id"))
    return ids.where(F.col("id") != "").distinct()


def first_arrivals(id_lines: DataFrame) -> DataFrame:
    """The ids of :func:`wanted_ids`, each with the time of the first file that lists it (``since``)."""
    ids = id_lines.select(id_list_entry(F.col("value")).alias("id"), "file_time")
    return ids.where(F.col("id") != "").groupBy("id").agg(F.min("file_time").alias("since"))


def union_id_sets(*id_sets: DataFrame) -> DataFrame:
    """Distinct union of several ``id`` frames (for example one per list file or source)."""
    out = id_sets[0].select("id")
    for more in id_sets[1:]:
        out = out.unionByName(more.select("id"))
    return out.distinct()


def load_wanted_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct wanted ids of both lists: ``list`` (business or user) and ``id``."""
    frames = [
        wanted_ids(read_id_lines(spark, base_dir, name)).select(F.lit(name).alias("list"), "id")
        for name in ID_LIST_TABLES
    ]
    return frames[0].unionByName(frames[1])
