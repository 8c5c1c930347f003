r"""Find personal data: by fixed rules, and by wording that the rules' finds have in common.

The rules find e-mail addresses, IP addresses, card numbers and phone numbers of
standard form.  Their finds are seeds.  The last one or two words before a seed are a
lexical pattern, such as ``card no.``; what follows the same words elsewhere is a
further instance of the pattern.  A pattern's score is the share of all its places in
the corpus at which an instance follows, each weighted by its own score; an instance
scores by the patterns that find it.  A few rounds over this graph let good patterns
vouch for new instances, and those for further patterns.  Patterns with a high score,
and enough different seeds, then mark identifiers that no rule knows.

Everything is written in column expressions.  Positions are code points, ends exclusive.
Finds of one kind never overlap, and no added find overlaps one by rule.  Null and empty
texts hold nothing.  Repeated rows have equal results; as evidence their copies count both
as instances and as places, but not as different instances.  Texts of any length are read
in full; a pattern's words are looked for in the 60 characters before an instance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.columns import spare_names
from quarry.session import checkpoint_dir

# Quantifiers are possessive and starts are tied to the start of a run wherever this
# finds the same text, so that no text takes more than linear time or deep recursion.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")
PATTERNS = dict(zip(KINDS, (EMAIL, IP, CARD, PHONE), strict=True))

_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
VALID_IP = rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"

# What may be an identifier: a word with a digit or @, and groups of digits after it.
_PLAIN = r"A-Za-z._%+()\-"
IDENTIFIER = rf"(?<![{_PLAIN}0-9@])[{_PLAIN}]*+[0-9@][{_PLAIN}0-9@]*+(?:\x20[0-9(][0-9()-]*+)*+"
#: Digits that an identifier without @ has at least.
IDENTIFIER_DIGITS = 6

CONTEXT_CHARS = 60
WORD = r"[^\x20\x09-\x0D]+"
ROUNDS = 3
#: Different instances that a pattern needs, and the least score that makes it trusted.
SUPPORT = 5
CONFIDENCE = 0.5
#: Patterns that are sent to all tasks; more of them are joined by a shuffle.
BROADCAST_PATTERNS = 100_000
#: Finds of a text whose lengths are added up at once.
BLOCK = 256


def running_totals(lengths: Column) -> Column:
    """Sums of an array's first 1, 2, ... values, by blocks so that long arrays stay cheap."""

    def totals(values: Column, start: Column) -> Column:
        return F.aggregate(values, F.array(start), lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x)))

    count = F.greatest(F.ceil(F.size(lengths) / BLOCK), F.lit(1)).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.slice(lengths, i * BLOCK + 1, F.lit(BLOCK)))
    sums = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda total, x: total + x))
    starts = totals(sums, F.lit(0))
    return F.flatten(F.transform(blocks, lambda block, i: F.slice(totals(block, starts[i]), F.lit(2), F.lit(BLOCK))))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def is_valid(kind: str) -> Callable[[Column], Column]:
    """Whether text of a kind's form is of that kind."""

    def valid(value: Column) -> Column:
        count = F.length(digits(value))
        if kind == "ip":
            return value.rlike(VALID_IP)
        if kind == "card":
            return count.between(16, 19) & F.call_function("luhn_check", digits(value))
        return count.between(8, 15) if kind == "phone" else F.lit(True)

    return valid


def located(frame: DataFrame, text: str, pattern: str, name: str) -> DataFrame:
    """Add an array ``name`` of every match: ``start, stop, value, before``."""
    value, gap, stop = spare_names(frame, "value", "gap", "stop")
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    frame = frame.withColumn(value, matches)
    frame = frame.withColumn(gap, F.when(F.size(value) > 0, F.split(text, pattern, -1)))
    steps = F.transform(value, lambda x, i: F.length(x) + F.length(F.col(gap)[i]))
    frame = frame.withColumn(stop, F.when(F.size(value) > 0, running_totals(steps)))
    found = F.transform(
        value,
        lambda x, i: F.struct(
            (F.col(stop)[i] - F.length(x)).alias("start"),
            F.col(stop)[i].alias("stop"),
            x.alias("value"),
            F.right(F.col(gap)[i], F.lit(CONTEXT_CHARS)).alias("before"),
        ),
    )
    return frame.withColumn(name, found).drop(value, gap, stop)


def by_rule(frame: DataFrame, text: str, names: dict[str, str]) -> DataFrame:
    """Add an array of valid ``start, stop`` for each kind of personal data."""
    for kind, name in names.items():
        frame = located(frame, text, PATTERNS[kind], name)
        valid = is_valid(kind)
        frame = frame.withColumn(name, F.filter(name, lambda x: valid(x["value"])))
        frame = frame.withColumn(name, F.transform(name, lambda x: F.struct(x["start"], x["stop"])))
    return frame


def kind_of(value: Column) -> Column:
    """The kind of the valid find by rule within an identifier, or null."""
    kind = F.lit(None).cast("string")
    for name in reversed(KINDS):
        found = F.regexp_extract_all(value, F.lit(PATTERNS[name]), F.lit(0))
        kind = F.when(F.exists(found, is_valid(name)), name).otherwise(kind)
    return kind


def last_words(text: Column) -> Column:
    """The last word, and the last two words joined by one space, of the text before an instance."""
    words = F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))
    two = F.when(F.size(words) > 1, F.array(F.array_join(F.slice(words, -2, 2), " "))).otherwise(F.array().cast("array<string>"))
    return F.when(F.size(words) > 0, F.concat(F.slice(words, -1, 1), two)).otherwise(F.array().cast("array<string>"))


def instances(found: DataFrame) -> DataFrame:
    """``key, start, stop, value, kind, pattern``: identifiers with each pattern before them."""
    one = found.select("key", F.explode("identifiers").alias("x")).select("key", "x.*")
    one = one.where(F.contains("value", F.lit("@")) | (F.length(digits(F.col("value"))) >= IDENTIFIER_DIGITS))
    return one.withColumn("kind", kind_of(F.col("value"))).withColumn("pattern", F.explode(last_words(F.col("before")))).drop("before")


def pattern_places(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """``pattern, places``: how often the words of each given pattern occur in all texts."""
    words = texts.select(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)).alias("words"))
    pairs = F.transform("words", lambda word, i: F.when(i > 0, F.concat_ws(" ", F.col("words")[i - 1], word)))
    places = words.select(F.explode(F.concat("words", pairs)).alias("pattern"))
    small = patterns.count() <= BROADCAST_PATTERNS
    return places.join(F.broadcast(patterns) if small else patterns, "pattern").groupBy("pattern").agg(F.count("*").alias("places"))


def trusted_patterns(edges: DataFrame, places: DataFrame) -> DataFrame:
    """``pattern, kind, score`` of the patterns that mostly stand before one kind of identifier.

    ``edges`` counts how often each value follows each pattern, with the kind that rules
    give it or null.
    """
    known = edges.where("kind is not null").select("value", "kind", F.lit(1.0).alias("score")).distinct()
    graph = edges.select("pattern", "value", "n")
    scored = known
    for _ in range(ROUNDS):
        weight = F.sum(F.col("n") * F.col("score"))
        support = F.count(F.when(F.col("score") >= CONFIDENCE, 1))
        patterns = (
            graph.join(scored, "value")
            .groupBy("pattern", "kind")
            .agg(weight.alias("weight"), support.alias("support"))
            .join(places, "pattern")
            .where(F.col("support") >= SUPPORT)
            .select("pattern", "kind", F.least(F.col("weight") / F.col("places"), F.lit(0.999)).alias("score"))
            .checkpoint()
        )
        doubt = F.sum(F.log(1 - F.col("score")))
        new = edges.where("kind is null").drop("kind").join(patterns, "pattern").groupBy("value", "kind").agg((1 - F.exp(doubt)).alias("score"))
        scored = known.unionByName(new)
    return patterns.where(F.col("score") >= CONFIDENCE)


def by_wording(found: DataFrame, texts: DataFrame) -> DataFrame:
    """``key, added``: identifiers without a known form that follow a trusted pattern."""
    placed = instances(found).checkpoint()
    edges = placed.groupBy("pattern", "value", "kind").agg(F.count("*").alias("n"))
    supported = edges.groupBy("pattern").agg(F.count("*").alias("values"), F.count("kind").alias("known"))
    supported = supported.where((F.col("values") >= SUPPORT) & (F.col("known") > 0)).select("pattern").checkpoint()
    edges = edges.join(supported, "pattern").checkpoint()
    patterns = trusted_patterns(edges, pattern_places(texts, supported).checkpoint())
    new = placed.where("kind is null").drop("kind").join(patterns, "pattern").groupBy("key", "start", "stop")
    kind = F.max_by("kind", F.struct("score", "kind"))
    return new.agg(kind.alias("kind")).groupBy("key").agg(F.collect_list(F.struct("kind", "start", "stop")).alias("added"))


def personal_data(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Add an array of ``start, stop`` for each kind by rule, and ``kind, start, stop`` for those by wording.

    The new columns' names are returned by kind, and under ``added``.  The text is dropped.
    """
    checkpoint_dir(docs.sparkSession)
    names = dict(zip((*KINDS, "added"), spare_names(docs, *KINDS, "added"), strict=True))
    text, key, identifiers = spare_names(docs, "whole_text", "text_key", "identifiers")
    rules = {kind: names[kind] for kind in KINDS}
    whole = docs.withColumn(text, F.coalesce("text", F.lit(""))).withColumn(key, F.sha2(F.col(text), 256)).drop("text")
    found = located(by_rule(whole, text, rules), text, IDENTIFIER, identifiers).drop(text).checkpoint()
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    once = found.select(F.col(key).alias("key"), F.col(identifiers).alias("identifiers")).where(F.size("identifiers") > 0)
    added = by_wording(once, texts).toDF(key, names["added"])
    ruled = F.concat(*(F.col(name) for name in rules.values()))
    apart = F.filter(names["added"], lambda x: ~F.exists(ruled, lambda y: (x["start"] < y["stop"]) & (y["start"] < x["stop"])))
    joined = found.drop(identifiers).join(added, key, "left")
    none = F.array().cast("array<struct<kind: string, start: int, stop: int>>")
    return joined.withColumn(names["added"], F.coalesce(apart, none)).drop(key), names


def labelled(spans: str, kind: str) -> Column:
    """Spans as ``kind, start, stop``."""
    return F.transform(spans, lambda x: F.struct(F.lit(kind).alias("kind"), x["start"], x["stop"]))


def spelled(spans: Column) -> Column:
    """Spans as ``kind:start:stop``, by kind in the usual order and then by start."""
    order = F.array(*map(F.lit, KINDS))
    ranked = F.transform(spans, lambda x: F.struct(F.array_position(order, x["kind"]), x["start"], x["stop"], x["kind"].alias("kind")))
    texts = F.transform(F.array_sort(ranked), lambda x: F.concat_ws(":", x["kind"], x["start"], x["stop"]))
    return F.array_join(texts, ",")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Finds by rule of every document, counted and digested, and all finds with those by wording."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    found, names = personal_data(docs)
    spans = F.concat(*(labelled(names[kind], kind) for kind in KINDS))
    counts = [F.size(names[kind]).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(spelled(spans), 256).alias("base_sha256"),
        spelled(F.concat(spans, names["added"])).alias("spans"),
    )
