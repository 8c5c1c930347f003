"""Reports over the current-state tables: counts, rankings and data-quality checks.

Joins between reviews and profiles aggregate the review side per key first
wherever the report only needs per-key figures, so the hot business or user
adds one row to the join, not a tenth of all reviews.  Rankings per group
take the top rows per (group, hash bucket) first and then per group, so a
group holding a third of all rows is never sorted whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.json import member_as_string
from quarry.functions.text import extract_id, id_list_entry
from quarry.operators import routing
from quarry.plans import current
from quarry.plans.ingest import ingest_reviews
from quarry.schemas import BUSINESS
from quarry.sources.tables import load_wanted_ids, read_id_lines, read_lines, wanted_ids

WELL_FORMED_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
WORD = r"[\p{L}\p{N}]+"


def top_n_per_group(
    rows: DataFrame, group: list[str], order: list[Column], n: int, rank_name: str = "rank", buckets: int = 64
) -> DataFrame:
    """The first ``n`` rows of each group by ``order`` (a total order), ranked 1..n.

    Rows are first cut to ``n`` per (group, hash bucket of the row), then to
    ``n`` per group, which bounds the work per task whatever the group size.
    """
    bucket = F.pmod(F.xxhash64(*rows.columns), F.lit(buckets))
    staged = rows.withColumn("_bucket", bucket)
    first = staged.withColumn("_r", F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy(*order)))
    kept = first.where(F.col("_r") <= n).drop("_r", "_bucket")
    ranked = kept.withColumn(rank_name, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.where(F.col(rank_name) <= n)


def _businesses(spark, base_dir):
    return current.upsert_business_latest(spark, base_dir).withColumn("state", F.upper("state"))


def _reviews(spark, base_dir, *columns):
    return current.upsert_reviews_latest(spark, base_dir, columns)


def _users(spark, base_dir, *columns):
    return current.upsert_users_latest(spark, base_dir, columns)


def _split_list(text: Column, drop: tuple[str, ...] = ("",)) -> Column:
    """Comma-separated text as distinct, trimmed, non-empty parts."""
    parts = F.transform(F.split(text, ","), lambda p: F.regexp_replace(p, r"^\s+|\s+$", ""))
    return F.array_distinct(F.filter(parts, lambda p: ~p.isin(*drop)))


def business_count_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct loaded US businesses per upper-cased state, and how many are open."""
    return _businesses(spark, base_dir).groupBy("state").agg(
        F.count_distinct("business_id").alias("businesses"),
        F.count_if(F.col("is_open") == 1).alias("open_businesses"),
    )


def _review_counts(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("reviews"))


def review_stats_by_business(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per business: distinct loaded reviews, mean stars and the range of date texts."""
    return _reviews(spark, base_dir, "business_id", "stars", "date").groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("stars").alias("avg_stars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def review_count_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Businesses whose declared review_count differs from their loaded reviews."""
    counts = _review_counts(_reviews(spark, base_dir, "business_id"))
    joined = _businesses(spark, base_dir).join(counts, "business_id", "left")
    loaded = F.coalesce(F.col("reviews"), F.lit(0)).cast("long")
    return joined.select(
        "business_id",
        F.col("review_count").alias("declared"),
        loaded.alias("loaded_reviews"),
        (F.col("review_count") - loaded).alias("gap"),
    ).where(F.col("declared") != F.col("loaded_reviews"))


def monthly_review_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews, mean stars and distinct reviewers per calendar month of the review date."""
    reviews = _reviews(spark, base_dir, "date", "stars", "user_id").where(F.col("date").rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])-"))
    return reviews.groupBy(F.substring("date", 1, 7).alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("stars").alias("avg_stars"),
        F.count_distinct("user_id").alias("reviewers"),
    )


def top_businesses_per_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most reviewed businesses of each state (ties by business_id)."""
    counts = _review_counts(_reviews(spark, base_dir, "business_id"))
    rows = _businesses(spark, base_dir).join(counts, "business_id", "left").select(
        "state", "business_id", "name", F.coalesce(F.col("reviews"), F.lit(0)).cast("long").alias("reviews")
    )
    ranked = top_n_per_group(rows, ["state"], [F.desc("reviews"), F.asc("business_id")], 10)
    return ranked.select("state", F.col("rank").cast("int"), "business_id", "name", "reviews")


def top_reviewers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 users with the most loaded reviews (ties by user_id), with businesses reviewed."""
    per_user = _reviews(spark, base_dir, "user_id", "business_id").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_distinct("business_id").alias("businesses")
    )
    top = per_user.orderBy(F.desc("reviews"), F.asc("user_id")).limit(100)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("reviews"), F.asc("user_id"))))
    return ranked.select(F.col("rank").cast("int"), "user_id", "reviews", "businesses")


def category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded businesses per category (comma-separated, trimmed, counted once per business)."""
    cats = _businesses(spark, base_dir).select(F.explode(_split_list(F.col("categories"))).alias("category"))
    return cats.groupBy("category").agg(F.count(F.lit(1)).alias("businesses"))


def elite_users_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users with elite status per year (four-digit parts of the elite list)."""
    years = F.filter(_split_list(F.col("elite")), lambda p: p.rlike(r"^[0-9]{4}\z"))
    rows = _users(spark, base_dir, "elite").select("user_id", F.explode(years).alias("year"))
    return rows.groupBy(F.col("year").cast("int").alias("year")).agg(F.count_distinct("user_id").alias("users"))


def friend_edges(users: DataFrame) -> DataFrame:
    """Distinct (user_id, friend_id) pairs listed by loaded profiles ('None' and blanks dropped)."""
    return users.select("user_id", F.explode(_split_list(F.col("friends"), ("", "None"))).alias("friend_id"))


def friend_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per loaded user: distinct friends listed, and how many of them have a loaded profile."""
    users = _users(spark, base_dir, "friends")
    known = users.select(F.col("user_id").alias("friend_id"), F.lit(True).alias("known"))
    edges = friend_edges(users).join(known, "friend_id", "left")
    per_user = edges.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("friends"), F.count_if(F.col("known")).alias("known_friends")
    )
    return users.select("user_id").join(per_user, "user_id", "left").select(
        "user_id",
        F.coalesce(F.col("friends"), F.lit(0)).cast("long").alias("friends"),
        F.coalesce(F.col("known_friends"), F.lit(0)).cast("long").alias("known_friends"),
    )


def reciprocal_friends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unordered pairs of loaded users who list each other (an aggregate, not a self-join)."""
    edges = friend_edges(_users(spark, base_dir, "friends")).where(F.col("user_id") != F.col("friend_id"))
    pairs = edges.select(
        F.least("user_id", "friend_id").alias("user_a"),
        F.greatest("user_id", "friend_id").alias("user_b"),
        (F.col("user_id") < F.col("friend_id")).alias("forward"),
    )
    both = pairs.groupBy("user_a", "user_b").agg(F.count_distinct("forward").alias("directions"))
    return both.where(F.col("directions") == 2).select("user_a", "user_b")


def review_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each loaded review with its business's name, city and state and its author's name."""
    businesses = _businesses(spark, base_dir).select(
        "business_id", F.col("name").alias("business_name"), "city", "state"
    )
    users = _users(spark, base_dir, "name").select("user_id", F.col("name").alias("user_name"))
    reviews = _reviews(spark, base_dir, "business_id", "user_id", "stars", "date").select("review_id", "business_id", "user_id", "stars", "date")
    joined = reviews.join(businesses, "business_id", "left").join(users, "user_id", "left")
    return joined.select(
        "review_id", "business_id", "user_id", "stars", "date", "business_name", "city", "state", "user_name"
    )


def review_stats_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews, mean stars, reviewed businesses and reviewers per state of loaded businesses."""
    facts = review_facts(spark, base_dir).where(F.col("state").isNotNull())
    return facts.groupBy("state").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("stars").alias("avg_stars"),
        F.count_distinct("business_id").alias("businesses"),
        F.count_distinct("user_id").alias("reviewers"),
    )


def user_review_count_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users whose declared review_count or average_stars disagree with their loaded reviews."""
    per_user = _reviews(spark, base_dir, "user_id", "stars").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("loaded_reviews"), F.avg("stars").alias("loaded_avg")
    )
    joined = _users(spark, base_dir, "review_count", "average_stars").join(per_user, "user_id", "left").select(
        "user_id",
        "review_count",
        F.coalesce(F.col("loaded_reviews"), F.lit(0)).cast("long").alias("loaded_reviews"),
        "average_stars",
        "loaded_avg",
    )
    off_count = F.col("review_count") != F.col("loaded_reviews")
    off_avg = (F.col("loaded_reviews") > 0) & (F.abs(F.col("average_stars") - F.col("loaded_avg")) > 0.5)
    return joined.where(off_count | off_avg)


def orphan_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded reviews whose business or user has no loaded profile."""
    known_business = (
        routing.accepted_rows(routing.route_by_validity(read_lines(spark, base_dir, "business"), BUSINESS), BUSINESS)
        .select("business_id")
        .distinct()
        .withColumn("has_business", F.lit(True))
    )
    known_user = _users(spark, base_dir).select("user_id").withColumn("has_user", F.lit(True))
    reviews = _reviews(spark, base_dir, "business_id", "user_id").select("review_id", "business_id", "user_id")
    joined = reviews.join(known_business, "business_id", "left").join(known_user, "user_id", "left")
    return joined.select(
        "review_id",
        "business_id",
        "user_id",
        F.col("has_business").isNull().alias("missing_business"),
        F.col("has_user").isNull().alias("missing_user"),
    ).where(F.col("missing_business") | F.col("missing_user"))


def id_file_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per id list file: lines, blank ids, ids with outer white space, distinct ids, matched ids."""
    frames = []
    for list_name, field in (("business", "business_id"), ("user", "user_id")):
        lines = read_id_lines(spark, base_dir, list_name).select(
            "src_file", id_list_entry(F.col("value")).alias("id")
        )
        seen = (
            read_lines(spark, base_dir, list_name)
            .select(extract_id(F.col("value"), field).alias("id"))
            .where(F.col("id").isNotNull())
            .distinct()
            .withColumn("matched", F.lit(True))
        )
        per_file = lines.groupBy("src_file").agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("id") == "").alias("blank"),
            F.count_if(F.col("id").rlike(r"^\s|\s$")).alias("spaced"),
        )
        ids = lines.where(F.col("id") != "").distinct().join(seen, "id", "left")
        per_id = ids.groupBy("src_file").agg(
            F.count(F.lit(1)).alias("distinct_ids"), F.count_if(F.col("matched")).alias("matched")
        )
        frames.append(
            per_file.join(per_id, "src_file", "left").select(
                "src_file",
                F.lit(list_name).alias("list"),
                "lines",
                "blank",
                "spaced",
                F.coalesce(F.col("distinct_ids"), F.lit(0)).cast("long").alias("distinct_ids"),
                F.coalesce(F.col("matched"), F.lit(0)).cast("long").alias("matched"),
            )
        )
    return frames[0].unionByName(frames[1])


def _words(text: Column) -> Column:
    # Lower-casing first could split a word: a capital dotted I becomes two characters.
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), 0), F.lower)


def top_words_by_stars(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 most frequent words (runs of Unicode letters or digits) per star rating."""
    words = _reviews(spark, base_dir, "stars", "text").select("stars", F.explode(_words(F.col("text"))).alias("word"))
    counts = words.groupBy("stars", "word").agg(F.count(F.lit(1)).alias("occurrences"))
    ranked = top_n_per_group(counts, ["stars"], [F.desc("occurrences"), F.asc("word")], 20)
    return ranked.select("stars", F.col("rank").cast("int"), "word", "occurrences")


def utc_timestamp(text: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` text read as a UTC time; NULL unless well formed and real.

    The fields are read by position and checked by ``try_make_timestamp`` in
    UTC, so the result does not depend on the session time zone.
    """

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    stamp = F.try_make_timestamp(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2).cast("decimal(16,6)"), F.lit("UTC")
    )
    # make_timestamp accepts second 60 as the next minute; a real time stops at 59.
    return F.when(text.rlike(WELL_FORMED_TIMESTAMP) & (part(18, 2) <= 59), stamp)


def well_formed_timestamp(text: Column) -> Column:
    """True for ``YYYY-MM-DD HH:MM:SS`` naming a real calendar time."""
    return F.coalesce(utc_timestamp(text).isNotNull(), F.lit(False))


def bad_review_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded reviews whose date text is not a well-formed, real timestamp."""
    return _reviews(spark, base_dir, "date").where(~well_formed_timestamp(F.col("date"))).select("review_id", "date")


def user_first_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's earliest loaded review with a well-formed date (ties by review_id)."""
    reviews = _reviews(spark, base_dir, "business_id", "user_id", "date", "stars").where(well_formed_timestamp(F.col("date")))
    first = reviews.groupBy("user_id").agg(
        F.min_by(F.struct("review_id", "business_id", "date", "stars"), F.struct("date", "review_id")).alias("r")
    )
    return first.select("user_id", "r.review_id", "r.business_id", "r.date", "r.stars")


def business_hours_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Opening hours of each current business, one row per weekday key holding ``H:M-H:M``."""
    routed = routing.route_by_state(read_lines(spark, base_dir, "business"), BUSINESS)
    hours = F.col("fields")["hours"]
    rows = routed.where(F.col("route") == routing.ACCEPTED).select(
        F.struct(*current.ORDER).alias(current.POSITION),
        member_as_string(F.col("fields")["business_id"]).alias("business_id"),
        F.when(hours["kind"] == "object", hours["text"]).alias("hours_json"),
    )
    latest = rows.groupBy("business_id").agg(
        F.max_by(F.col("hours_json"), F.col(current.POSITION)).alias("hours_json")
    )
    entries = F.map_entries(F.from_json("hours_json", "map<string,string>"))
    keys = F.reverse(F.transform(entries, lambda e: e["key"]))
    # A repeated day keeps its last value, as every reader of the line does.
    last_entries = F.filter(entries, lambda e, i: i == F.size(entries) - F.array_position(keys, e["key"]))
    days = latest.select("business_id", F.explode(last_entries).alias("e")).select(
        "business_id", F.col("e.key").alias("day"), F.col("e.value").alias("span")
    )
    pattern = r"^([0-9]{1,2}):([0-9]{1,2})-([0-9]{1,2}):([0-9]{1,2})\z"
    parts = [F.regexp_extract("span", pattern, i).cast("int") for i in range(1, 5)]
    ok = (
        F.col("span").rlike(pattern)
        & (parts[0] <= 23)
        & (parts[1] <= 59)
        & (parts[2] <= 23)
        & (parts[3] <= 59)
    )

    def hhmm(h, m):
        return F.concat(F.lpad(h.cast("string"), 2, "0"), F.lit(":"), F.lpad(m.cast("string"), 2, "0"))

    return days.where(ok).select("business_id", "day", hhmm(parts[0], parts[1]).alias("open"), hhmm(parts[2], parts[3]).alias("close"))


def wanted_ids_unmatched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wanted business ids with no accepted review, and how many review lines name them."""
    wanted = wanted_ids(read_id_lines(spark, base_dir, "business"))
    loaded = ingest_reviews(spark, base_dir).select(F.col("business_id").alias("id")).distinct()
    seen = (
        read_lines(spark, base_dir, "review")
        .select(extract_id(F.col("value"), "business_id").alias("id"))
        .where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("seen_lines"))
    )
    unmatched = wanted.join(loaded, "id", "left_anti")
    return unmatched.join(seen, "id", "left").select(
        "id", F.coalesce(F.col("seen_lines"), F.lit(0)).cast("long").alias("seen_lines")
    )


def approx_distinct_reviewers_per_business(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct reviewers per business, counted exactly in two cheap aggregation steps.

    The distinct (business_id, user_id) pairs are found first, shuffled by
    both ids, so the hot business is spread over many tasks; a count per
    business then combines map-side.  This is exact (so within any error
    bound) and keeps no per-business sketch: with many businesses holding a
    few reviews each, fixed-size HyperLogLog buffers per business would cost
    more than the pairs themselves.
    """
    pairs = _reviews(spark, base_dir, "business_id", "user_id").select("business_id", "user_id").distinct()
    return pairs.groupBy("business_id").agg(F.count("user_id").alias("reviewers"))


def approx_review_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of text length (code points) per stars value."""
    lengths = _reviews(spark, base_dir, "stars", "text").select("stars", F.char_length("text").alias("length"))
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], 10000)
    return lengths.groupBy("stars").agg(F.count(F.lit(1)).alias("reviews"), q.alias("q")).select(
        "stars",
        "reviews",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def wanted_business_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct business ids of the id list files (list ``business`` of the wanted ids)."""
    return load_wanted_ids(spark, base_dir).where(F.col("list") == "business").select("id")
