"""Jobs that keep stored tables up to date: histories, merges with a change feed, and erasure."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.current import POSITION, rows_of
from quarry.schemas import BUSINESS, REVIEW, SCHEMAS, USER, LoadSchema
from quarry.session import checkpoint_dir, scratch_path
from quarry.sinks.keyed import KeyedTable
from quarry.sources.tables import load_wanted_ids, read_lines, read_table

PLACE = "struct<file_time: timestamp, src_file: string, line_no: bigint>"


# Histories -------------------------------------------------------------------

def history_table(spark: SparkSession, path: str, schema: LoadSchema) -> KeyedTable:
    """A table of every version of each row; ``last_line`` is the last line that confirmed a version."""
    columns = f"{schema.ddl()}, version int, valid_from timestamp, valid_to timestamp, last_line {PLACE}"
    return KeyedTable(spark, path, columns, schema.key)


def extended(history: DataFrame, rows: DataFrame, schema: LoadSchema) -> DataFrame:
    """The history with newer rows added: equal neighbours in line order are one version.

    The open version of a key takes part as the line that began it.  Rows up to the last
    line already seen for their key change nothing.
    """
    open_now = history.where("valid_to is null")
    begun = open_now.select(*schema.names, F.col("version").alias("base"), F.col("valid_from").alias("time"), F.col("last_line").alias("line"))
    seen = open_now.select(schema.key, "last_line")
    newer = rows.join(seen, schema.key, "left").where(F.col("last_line").isNull() | (F.col(POSITION) > F.col("last_line")))
    newer = newer.select(*schema.names, F.lit(None).cast("int").alias("base"), F.col(f"{POSITION}.file_time").alias("time"), F.col(POSITION).alias("line"))

    in_order = Window.partitionBy(schema.key).orderBy("line")
    values = F.struct(*schema.names)
    steps = begun.unionByName(newer).withColumn("new", (~values.eqNullSafe(F.lag(values).over(in_order))).cast("int"))
    first = F.coalesce(F.first("base").over(in_order), F.lit(1))
    steps = steps.withColumn("version", (F.sum("new").over(in_order) + first - 1).cast("int"))
    # A version's lines are all equal, so its values come from any of them.
    versions = steps.groupBy(schema.key, "version").agg(
        *(F.first(name).alias(name) for name in schema.names if name != schema.key),
        F.min_by("time", "line").alias("valid_from"),
        F.max("line").alias("last_line"),
    )
    following = F.lead("valid_from").over(Window.partitionBy(schema.key).orderBy("version"))
    return history.where("valid_to is not null").unionByName(versions.withColumn("valid_to", following))


def extend_history(table: KeyedTable, rows: DataFrame, schema: LoadSchema) -> None:
    """Add rows with positions to a stored history; files must come in order, repeats change nothing."""
    table.change(rows.select(schema.key), lambda history: extended(history, rows, schema))


def business_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each business with the time from and to which it was current."""
    table = history_table(spark, scratch_path(spark, "business-history"), BUSINESS)
    extend_history(table, rows_of("business", read_lines(spark, base_dir, "business")), BUSINESS)
    return table.rows().select(*BUSINESS.names, "version", "valid_from", "valid_to")


# Current tables ----------------------------------------------------------------

def current_table(spark: SparkSession, path: str, schema: LoadSchema) -> KeyedTable:
    """A table with one row per key and the line it came from."""
    return KeyedTable(spark, path, f"{POSITION} {PLACE}, {schema.ddl()}", schema.key)


def newest(rows: DataFrame, schema: LoadSchema) -> DataFrame:
    """The last row of each key; of rows from one position, that with the higher ``turn``."""
    payload = F.struct(POSITION, *(name for name in schema.names if name != schema.key))
    last = rows.groupBy(schema.key).agg(F.max_by(payload, F.struct(POSITION, "turn")).alias("row"))
    return last.select(schema.key, "row.*").select(POSITION, *schema.names)


def merge_rows(table: KeyedTable, rows: DataFrame, schema: LoadSchema) -> DataFrame:
    """Merge rows into a current table; returns ``id, change, changed_columns`` of the keys that changed.

    A later line wins, and a new one over a stored one of the same position.  A key whose
    values stay the same is not reported, but the table keeps its newer position, so that
    lines which arrive out of order are still judged rightly.
    """
    checkpoint_dir(table.spark)
    new = newest(rows.withColumn("turn", F.lit(1)), schema)
    both = new.alias("new").join(table.rows().alias("old"), F.col(f"new.{schema.key}") == F.col(f"old.{schema.key}"), "left")
    differing = [F.when(~F.col(f"new.{name}").eqNullSafe(F.col(f"old.{name}")), name) for name in schema.names]
    absent, at, stored_at = F.col(f"old.{schema.key}").isNull(), F.col(f"new.{POSITION}"), F.col(f"old.{POSITION}")
    compared = both.where(absent | (at >= stored_at)).select(
        "new.*",
        F.when(absent, "insert").when(at > stored_at, "later").otherwise("same").alias("found"),
        F.array_sort(F.array_compact(F.array(*differing))).alias("differing"),
    )
    compared = compared.checkpoint()
    changed = F.size("differing") > 0
    changes = compared.where(changed).select(
        F.col(schema.key).alias("id"),
        F.when(F.col("found") == "insert", "insert").otherwise("update").alias("change"),
        F.when(F.col("found") != "insert", F.col("differing")).alias("changed_columns"),
    )
    moved = compared.where(changed | (F.col("found") == "later")).select(POSITION, *schema.names)

    def merged(stored: DataFrame) -> DataFrame:
        return newest(stored.withColumn("turn", F.lit(0)).unionByName(moved.withColumn("turn", F.lit(1))), schema)

    table.change(moved.select(schema.key), merged)
    return changes


def merge_landed_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the current tables, merge the landed lines into them, and return what that changed."""
    root = scratch_path(spark, "merge-landed")
    landed = read_table(spark, base_dir, "landings")
    for name, schema in SCHEMAS.items():
        table = current_table(spark, f"{root}/{name}", schema)
        merge_rows(table, rows_of(name, read_lines(spark, base_dir, name)), schema)
        changes = merge_rows(table, rows_of(name, landed.where(F.col("dataset") == name).drop("dataset")), schema)
        changes.withColumn("dataset", F.lit(name)).write.mode("append").parquet(f"{root}/changes")
    return spark.read.parquet(f"{root}/changes").select("dataset", "id", "change", "changed_columns")


# Erasure -----------------------------------------------------------------------

def friend_ids(friends: Column) -> Column:
    """The ids in a friend list, in order and with repeats."""
    parts = F.transform(F.split(friends, ","), lambda part: F.regexp_replace(part, r"^\s+|\s+$", ""))
    return F.filter(parts, lambda part: ~part.isin("", "None"))


def without_friends(users: DataFrame, erased: DataFrame) -> DataFrame:
    """``user_id, left`` of the users who list an erased id: the other ids, as the list's new text."""
    listed = users.select("user_id", F.posexplode(friend_ids(F.col("friends"))).alias("place", "id"))
    marked = listed.join(erased.withColumn("gone", F.lit(True)), "id", "left")
    kept = F.array_sort(F.collect_list(F.when(F.col("gone").isNull(), F.struct("place", "id"))))
    lists = marked.groupBy("user_id").agg(kept.alias("kept"), F.max("gone").alias("gone")).where("gone")
    return lists.select("user_id", F.when(F.size("kept") > 0, F.array_join("kept.id", ", ")).otherwise("None").alias("left"))


def erase_from(users: KeyedTable, reviews: KeyedTable, erased: DataFrame) -> None:
    """Delete the profiles and reviews of the users in ``erased.id``, and their ids in friend lists.

    Rows without any of these ids stay as they are, and erasing again changes nothing.
    """
    checkpoint_dir(users.spark)
    erased = erased.select("id").distinct().checkpoint()
    gone = erased.select(F.col("id").alias("user_id"))
    lists = without_friends(users.rows(), erased).checkpoint()

    def edited(stored: DataFrame) -> DataFrame:
        joined = stored.join(gone, "user_id", "left_anti").join(lists, "user_id", "left")
        return joined.withColumn("friends", F.coalesce("left", "friends")).select(*stored.columns)

    listed = users.rows().join(gone, "user_id", "left_semi").select("user_id")
    users.change(listed.unionByName(lists.select("user_id")), edited)
    written = reviews.rows().join(gone, "user_id", "left_semi").select("review_id")
    reviews.change(written, lambda stored: stored.join(gone, "user_id", "left_anti").select(*stored.columns))


def erase_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Erase the users on the user id lists; returns what is left of the user and review tables."""
    root = scratch_path(spark, "erase-users")
    tables = {schema.name: current_table(spark, f"{root}/{schema.name}", schema) for schema in (USER, REVIEW)}
    for name, table in tables.items():
        merge_rows(table, rows_of(name, read_lines(spark, base_dir, name)), SCHEMAS[name])
    erase_from(tables["user"], tables["review"], load_wanted_ids(spark, base_dir).where("list = 'user'"))
    left = {
        "user": tables["user"].rows().select(F.col("user_id").alias("id"), "user_id", "friends"),
        "review": tables["review"].rows().select(F.col("review_id").alias("id"), "user_id", F.lit(None).cast("string").alias("friends")),
    }
    parts = [rows.select(F.lit(name).alias("dataset"), "id", "user_id", "friends") for name, rows in left.items()]
    return reduce(DataFrame.unionByName, parts)
