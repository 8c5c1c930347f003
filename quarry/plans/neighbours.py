"""Businesses that belong together: by the people who review them, and by place and trade."""

from __future__ import annotations

from functools import reduce
from itertools import product
from math import asin

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.numbering import numbered
from quarry.plans.current import upsert_business_latest, upsert_reviews_latest
from quarry.plans.reports import top_n_per_group
from quarry.session import checkpoint_dir

ALSO_REVIEWED = 10
#: A user's businesses are paired in parts of about this many, each part in a task of its own choice.
USER_PART = 500

COMPETITORS = 5
EARTH_KM = 6371.0
#: Edge of the smallest grid cells, in earth radii (about 1.5 km), and how much larger each next grid's are.
FINEST, GROWTH = 2.0**-12, 4


# Shared reviewers ----------------------------------------------------------------

def shared_reviewers(reviews: DataFrame) -> DataFrame:
    """``one, other, shared``: how many users reviewed both of two businesses, for ``one < other``.

    A user of many businesses is paired part by part, so that no task holds all of their
    pairs; counts are added up before they are shuffled.
    """
    pairs = reviews.select("user_id", "business_id").where("user_id is not null and business_id is not null").distinct()
    parts = pairs.groupBy("user_id").agg(F.ceil(F.count("*") / USER_PART).alias("parts")).where("parts > 1")
    dealt = pairs.join(parts, "user_id", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    one = dealt.select("user_id", F.col("business_id").alias("one"), F.pmod(F.xxhash64("business_id"), "parts").alias("part"))
    other = dealt.select("user_id", F.col("business_id").alias("other"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    return one.join(other, ["user_id", "part"]).where("one < other").groupBy("one", "other").agg(F.count("*").alias("shared"))


def also_reviewed_businesses(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each business, the ten others that share most reviewers with it.

    Pairs are counted and ranked by number, not by id: there are many more of them than
    reviews.  Numbers follow the order of the ids.
    """
    checkpoint_dir(spark)
    reviews = upsert_reviews_latest(spark, base_dir, ("user_id", "business_id")).select("user_id", "business_id").checkpoint()
    places = numbered(reviews.select("business_id").where("business_id is not null").distinct(), [], [F.col("business_id")], "number").checkpoint()
    shared = shared_reviewers(reviews.join(places, "business_id").select("user_id", F.col("number").cast("int").alias("business_id")))
    ways = F.array(F.struct("one", "other"), F.struct(F.col("other").alias("one"), F.col("one").alias("other")))
    both = shared.select(F.explode(ways).alias("way"), "shared").select(
        F.col("way.one").alias("one"), F.col("way.other").alias("other"), "shared"
    )
    # A business has no more pairs than there are businesses, and tasks drop most of them before the shuffle.
    top = top_n_per_group(both, ["one"], [F.desc("shared"), F.col("other")], ALSO_REVIEWED, buckets=1)
    named = top.join(places.toDF("business_id", "one"), "one").join(places.toDF("other_id", "other"), "other")
    return named.select("business_id", "rank", "other_id", "shared")


# Nearest competitors ---------------------------------------------------------------

def distance_km(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Great-circle distance by the haversine formula."""
    north, east = F.radians(other_latitude - latitude), F.radians(other_longitude - longitude)
    across = F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude))
    half = F.pow(F.sin(north / 2), 2) + across * F.pow(F.sin(east / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def cell(size: float) -> list[Column]:
    """Cell numbers of a place in a grid of cubes through the earth, which has no edge or pole."""
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    axes = (F.cos(latitude) * F.cos(longitude), F.cos(latitude) * F.sin(longitude), F.sin(latitude))
    return [F.floor(axis / size) for axis in axes]


def nearest_of_kind(places: DataFrame, most: int = COMPETITORS) -> DataFrame:
    """``id, rank, other_id, distance_km``: for each place the nearest others that share a kind.

    ``places`` has ``id, latitude, longitude`` and an array ``kinds``.  Places are looked for
    in a fine grid first, in the cells around each one.  Those whose last neighbour may lie
    beyond these cells go on to a grid of larger cells, up to one that holds everything.
    """
    checkpoint_dir(places.sparkSession)
    asking = places.checkpoint()
    one = asking.select("id", "latitude", "longitude", F.explode("kinds").alias("kind"))
    found, size = [], FINEST
    while True:
        x, y, z = cell(size)
        around = F.array(*(F.struct(x + i, y + j, z + k) for i, j, k in product((-1, 0, 1), repeat=3)))
        near = asking.select("id", "latitude", "longitude", F.explode("kinds").alias("kind"), around.alias("around"))
        near = near.select("id", "latitude", "longitude", "kind", F.inline("around").alias("x", "y", "z"))
        others = one.select(F.col("id").alias("other_id"), F.col("latitude").alias("north"), F.col("longitude").alias("east"), "kind", x.alias("x"), y.alias("y"), z.alias("z"))
        away = distance_km(F.col("latitude"), F.col("longitude"), F.col("north"), F.col("east"))
        pairs = near.join(others, ["kind", "x", "y", "z"]).where("id != other_id").groupBy("id", "other_id").agg(F.min(away).alias("distance_km"))
        ranked = top_n_per_group(pairs, ["id"], [F.col("distance_km"), F.col("other_id")], most).checkpoint()
        if size >= 2:  # the earth's diameter: every place was compared
            found.append(ranked)
            break
        reach = 2 * EARTH_KM * asin(size / 2) * (1 - 1e-9)
        settled = ranked.where((F.col("rank") == most) & (F.col("distance_km") <= reach)).select("id")
        found.append(ranked.join(settled, "id", "left_semi"))
        asking = asking.join(settled, "id", "left_anti").checkpoint()
        if asking.isEmpty():
            break
        size *= GROWTH
    return reduce(DataFrame.unionByName, found).select("id", "rank", "other_id", "distance_km")


def nearest_competitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each open business, the five nearest open businesses that share a category with it."""
    columns = ("is_open", "latitude", "longitude", "categories")
    businesses = upsert_business_latest(spark, base_dir, columns)
    kinds = F.transform(F.split("categories", ","), lambda part: F.regexp_replace(part, r"^\s+|\s+$", ""))
    placed = businesses.where("is_open = 1 and latitude between -90 and 90 and longitude between -180 and 180")
    placed = placed.select(F.col("business_id").alias("id"), "latitude", "longitude", F.array_distinct(F.array_remove(kinds, "")).alias("kinds"))
    return nearest_of_kind(placed).toDF("business_id", "rank", "competitor_id", "distance_km")
