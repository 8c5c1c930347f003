"""Mix documents of several sources to target weights by systematic sampling.

Every document of a source is expected to be taken ``target / source size``
times.  These expectations are summed along the source's documents from a
random start (of a few random ones, that which comes nearest to the target), and a document is taken once for each whole number that the sum
crosses at it.  Documents are ordered by size, so short and long ones are taken
in proportion and the words taken come close to the target.

The running sum is the document's rank times a constant.  Ranks are built from
counts of small cells (source, size, hash), so no source has to be sorted in one
task.  The result depends on the rows alone: reruns agree.

Sources are ranked by code point with null last.  A null text has size 0 and
is taken without adding words.  Rows that repeat an id are separate documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.columns import spare_names
from quarry.llm.words import WORD_PATTERN

#: Weights given to the ranked sources in turn.
WEIGHTS = (5, 2, 1)
#: No source is repeated more often than this.
MAX_REPEATS = 3
#: Documents of equal source and size are dealt to so many cells.
CELLS = 64
#: Random starts tried for each source.
STARTS = 32


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to ``source, source_size``: the words to take from each source.

    Sources share the total by weight.  A target stops at ``max_repeats`` times
    its source's size and the others share the rest, which comes to one common
    level ``words per weight`` for all sources below their limit.  With sources
    ordered by limit per weight, those before some point are at their limit.
    """
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") - 1) % len(weights) + 1).cast("double")
    ranked = ranked.select("source", "source_size", weight.alias("weight")).withColumn(
        "limit", F.lit(float(max_repeats)) * F.col("source_size")
    )
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(onward)
    # Holding back a source below its limit only lowers the level, so the highest one that fits is right.
    found = F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything)
    return (
        ranked.withColumn("level", level)
        .withColumn("level", found)
        .select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))
    )


def crossings(before: Column, after: Column, rate: Column, start: Column) -> Column:
    """Whole numbers that the sum of expectations crosses between two ranks."""
    return F.floor(after * rate + start) - F.floor(before * rate + start)


def best_start(seed: int) -> Column:
    """Of some random starts for a source, the one whose words come nearest to the target.

    Documents of a cell have one size, so the cells tell the words of every start.
    """
    after = F.col("earlier") + F.col("documents")
    trials = []
    for trial in range(STARTS):
        # A start with few binary digits keeps sums of whole expectations exact.
        start = F.pmod(F.xxhash64("key", "none", F.lit(seed + trial)), F.lit(1024)) / 1024
        words = F.sum(F.col("size") * crossings(F.col("earlier"), after, F.col("rate"), start))
        trials.append(F.struct(F.abs(words - F.max("target")).alias("miss"), F.max(start).alias("start")))
    return F.array_min(F.array(*trials))["start"]


def plan_copies(docs: DataFrame, seed: int = 11) -> tuple[DataFrame, dict[str, str]]:
    """All documents with how often each is taken.

    ``docs`` has ``doc_id``, ``source`` and ``text``.  Returns the frame and the
    names of its new columns, by what they hold: ``size``, ``source_size``,
    ``target`` and ``copies``.
    """
    new = ("size", "source_size", "target", "copies", "source_key", "no_source", "cell", "tie")
    name = dict(zip(new, spare_names(docs, *new), strict=True))
    sized = docs.withColumns(
        {
            name["size"]: F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long"),
            name["source_key"]: F.coalesce("source", F.lit("")),
            name["no_source"]: F.col("source").isNull(),
            name["tie"]: F.xxhash64("doc_id", "text"),
        }
    ).withColumn(name["cell"], F.pmod(F.col(name["tie"]), F.lit(CELLS)))
    keys = [name["source_key"], name["no_source"], name["size"], name["cell"]]

    cells = sized.groupBy(*(F.col(column).alias(key) for column, key in zip(keys, ("key", "none", "size", "cell"), strict=True)))
    cells = cells.agg(F.count("*").alias("documents"))
    by_source = cells.groupBy("key", "none").agg(F.sum(F.col("documents") * F.col("size")).alias("source_size"))
    targets = source_targets(by_source.select(F.when(~F.col("none"), F.col("key")).alias("source"), "source_size"))
    targets = targets.select(
        F.coalesce("source", F.lit("")).alias("key"), F.col("source").isNull().alias("none"), "source_size", "target"
    )
    earlier = Window.partitionBy("key", "none").orderBy("size", "cell").rowsBetween(Window.unboundedPreceding, -1)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    cells = cells.withColumn("earlier", F.coalesce(F.sum("documents").over(earlier), F.lit(0)))
    cells = cells.join(targets, ["key", "none"]).withColumn("rate", rate)
    starts = cells.groupBy("key", "none").agg(best_start(seed).alias("start"))
    cells = cells.join(starts, ["key", "none"]).select(
        *(F.col(key).alias(column) for column, key in zip(keys, ("key", "none", "size", "cell"), strict=True)),
        F.col("source_size").alias(name["source_size"]),
        F.col("target").alias(name["target"]),
        F.struct("earlier", "rate", "start").alias(name["copies"]),
    )
    plan = F.col(name["copies"])
    rank = plan["earlier"] + F.row_number().over(Window.partitionBy(*keys).orderBy("doc_id", name["tie"]))
    crossed = crossings(rank - 1, rank, plan["rate"], plan["start"])
    mixed = sized.join(cells, keys).withColumn(name["copies"], F.least(crossed, F.ceil(plan["rate"])))
    added = {key: name[key] for key in ("size", "source_size", "target", "copies")}
    return mixed.select(*docs.columns, *added.values()), added


def mix_sources(docs: DataFrame) -> DataFrame:
    """The mix itself: each taken document as often as it is taken, columns unchanged."""
    planned, name = plan_copies(docs)
    taken = planned.where(F.col(name["copies"]) > 0)
    [copy] = spare_names(planned, "copy")
    return taken.withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(name["copies"])))).select(*docs.columns)


def mixed_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix takes from every document."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "source", "text")
    planned, name = plan_copies(docs)
    return planned.select(
        "doc_id",
        F.col(name["size"]).alias("size"),
        F.col(name["source_size"]).alias("source_size"),
        F.col(name["target"]).alias("target"),
        (F.col(name["size"]) * F.col(name["copies"])).alias("taken"),
    )
