"""Repair of quarantined lines whose faults leave no doubt about what was meant.

A load keeps its rows and its quarantined lines in one folder.  Every load or repair
writes both under a name of its own and counts once it is in the folder's log, so a line
leaves the quarantine in the same step in which its row joins the table.  A run that
stops before that leaves both as they were, and a repeated repair finds nothing to do.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import routing
from quarry.operators.shaping import schema_breaches, typed_columns
from quarry.plans.ingest import review_routed
from quarry.schemas import FLOAT64, LINE_COLUMNS, LINE_SCHEMA, REVIEW, LoadSchema
from quarry.session import checkpoint_dir, path_exists, scratch_path
from quarry.sources.tables import read_id_lines, read_lines

#: A number as JSON spells it, and nothing around it.
JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


class LoadStore:
    """The rows of repeated loads, and the lines that wait for repair."""

    def __init__(self, spark: SparkSession, path: str, schema: LoadSchema) -> None:
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def runs(self) -> list[tuple[str, bool]]:
        """Every recorded run in order, and whether its quarantine replaced the earlier one."""
        if not path_exists(self.spark, f"{self.path}/log"):
            return []
        log = self.spark.read.schema("number int, run string, replaces boolean").parquet(f"{self.path}/log")
        return [(row.run, row.replaces) for row in log.orderBy("number").collect()]

    def rows(self, run: str | None = None) -> DataFrame:
        """The rows of all runs, or of one."""
        runs = [run] if run else [name for name, _ in self.runs()]
        return self._read("rows", runs, self.schema.struct())

    def quarantine(self) -> DataFrame:
        """The lines that wait for repair, as they were landed."""
        waiting: list[str] = []
        for run, replaces in self.runs():
            waiting = [run] if replaces else [*waiting, run]
        return self._read("quarantine", waiting, LINE_SCHEMA)

    def _read(self, part: str, runs: list[str], schema) -> DataFrame:
        folders = [f"{self.path}/{part}/{run}" for run in runs]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def add(self, rows: DataFrame, lines: DataFrame, replaces: bool = False) -> str:
        """Record rows and quarantined lines as one run; returns its name."""
        number, run = len(self.runs()), uuid.uuid4().hex
        rows.select(*self.schema.names).write.parquet(f"{self.path}/rows/{run}")
        lines.select(*LINE_COLUMNS).write.parquet(f"{self.path}/quarantine/{run}")
        entry = self.spark.createDataFrame([(number, run, replaces)], "number int, run string, replaces boolean")
        entry.coalesce(1).write.mode("append").parquet(f"{self.path}/log")
        return run


def repaired_fields(fields: Column, schema: LoadSchema) -> Column:
    """A line's values without keys outside the schema, and with numbers where a number column holds one as text."""
    numbers = [column.name for column in schema.columns if column.type == FLOAT64]
    known = F.map_filter(fields, lambda key, value: key.isin(schema.names))

    def read(key: Column, value: Column) -> Column:
        spelled = key.isin(numbers) & (value["kind"] == "string") & value["text"].rlike(JSON_NUMBER)
        return F.struct(F.when(spelled, F.lit("number")).otherwise(value["kind"]).alias("kind"), value["text"].alias("text"))

    return F.transform_values(known, read)


def load(store: LoadStore, routed: DataFrame) -> str:
    """Add the accepted rows of routed lines to a store, and quarantine those in breach of the schema."""
    checkpoint_dir(store.spark)
    staged = routed.where(F.col("route").isin(routing.ACCEPTED, routing.SCHEMA_VIOLATION)).checkpoint()
    return store.add(routing.accepted_rows(staged, store.schema), routing.rejects(staged))


def repair(store: LoadStore) -> DataFrame:
    """Load the quarantined lines that can be repaired; returns their rows.

    A line is repaired when unknown keys and numbers written as text are all its faults.
    Any other fault leaves the whole line in quarantine, unchanged.
    """
    checkpoint_dir(store.spark)
    read = routing.with_members(store.quarantine()).withColumn("fields", repaired_fields(F.col("fields"), store.schema))
    sound = F.coalesce(F.size(schema_breaches(F.col("fields"), store.schema)) == 0, F.lit(False))
    judged = routing.computed(read.select(*LINE_COLUMNS, "fields", sound.alias("sound"))).checkpoint()
    rows = judged.where("sound").select(*typed_columns(F.col("fields"), store.schema))
    if rows.isEmpty():
        return rows
    return store.rows(store.add(rows, judged.where("not sound"), replaces=True))


def repair_rejected_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the wanted reviews, then repair what was quarantined: the rows that the repair adds."""
    store = LoadStore(spark, scratch_path(spark, "reviews-repair"), REVIEW)
    load(store, review_routed(read_lines(spark, base_dir, "review"), read_id_lines(spark, base_dir, "business")))
    return repair(store)
