"""Strict loads, stored tables and neighbours, compared with plain Python on small made-up rows."""

import datetime
import itertools
import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.numbering import numbered
from quarry.plans import ingest, neighbours, stored
from quarry.plans.current import POSITION, latest_per_key, rows_of
from quarry.schemas import BUSINESS, LINE_SCHEMA, REVIEW, USER
from quarry.sources.tables import read_lines

BUSINESS_ROW = dict.fromkeys(BUSINESS.names, "x") | dict.fromkeys(["is_open", "latitude", "longitude", "review_count", "stars"], 1)


def business(number, **values):
    return json.dumps(BUSINESS_ROW | {"business_id": f"b{number}", "state": "AZ", "attributes": None, "hours": None} | values)


def lines(spark, texts, day=1):
    time = datetime.datetime(2022, 1, day)
    return spark.createDataFrame([(f"file{day}", time, i + 1, text) for i, text in enumerate(texts)], LINE_SCHEMA)


def test_strict_load_is_all_or_nothing(spark, tmp_path):
    good = lines(spark, [business(1), business(2, state="ZZ"), business(1), business(3)[:-1]])
    how = {"fmt": "orc", "options": {"compression": "zlib"}, "on_error": "fail"}
    ingest.run_business_ingest(spark, good, "strict_test", f"{tmp_path}/rejects", **how)
    assert spark.table("strict_test").count() == 2
    assert {row.route: row.value for row in spark.read.text(f"{tmp_path}/rejects").collect()} == {
        "non_us": business(2, state="ZZ"), "invalid": business(3)[:-1],
    }
    files = [row[0] for row in spark.table("strict_test").select("_metadata.file_name").distinct().collect()]
    assert files and all(name.endswith(".zlib.orc") for name in files)
    bad = lines(spark, [business(4), business(5, stars=None), business(6, unknown=1)], day=2)
    with pytest.raises(ingest.BadRecordError, match="schema_violation in file2, line 2"):
        ingest.run_business_ingest(spark, bad, "strict_test", f"{tmp_path}/rejects", **how)
    assert spark.table("strict_test").count() == 2
    assert spark.read.text(f"{tmp_path}/rejects").count() == 2
    ingest.run_business_ingest(spark, bad, "strict_test", f"{tmp_path}/rejects")
    assert spark.table("strict_test").count() == 3
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_history_by_runs_equals_one_run(spark, tmp_path):
    days = [
        [business(1), business(2), business(1, stars=2)],
        [business(1, stars=2), business(3)],
        [business(1), business(1), business(2, name="new"), "junk"],
    ]
    parts = [rows_of("business", lines(spark, texts, day)) for day, texts in enumerate(days, 1)]
    step = stored.history_table(spark, f"{tmp_path}/steps", BUSINESS)
    for part in [parts[0], parts[1], parts[1], parts[2], parts[0]]:
        stored.extend_history(step, part, BUSINESS)
    whole = stored.history_table(spark, f"{tmp_path}/whole", BUSINESS)
    stored.extend_history(whole, parts[0].unionByName(parts[1]).unionByName(parts[2]), BUSINESS)
    columns = ["business_id", "version", "stars", "name", F.dayofmonth("valid_from"), F.dayofmonth("valid_to")]
    expected = [
        ("b1", 1, 1, "x", 1, 1), ("b1", 2, 2, "x", 1, 3), ("b1", 3, 1, "x", 3, None),
        ("b2", 1, 1, "x", 1, 3), ("b2", 2, 1, "new", 3, None), ("b3", 1, 1, "x", 2, None),
    ]
    for table in (step, whole):
        assert [tuple(row) for row in table.rows().select(*columns).orderBy("business_id", "version").collect()] == expected


def test_merge_rewrites_only_touched_buckets_and_reports_changes(spark, tmp_path):
    table = stored.current_table(spark, f"{tmp_path}/current", BUSINESS)
    first = rows_of("business", lines(spark, [business(i) for i in range(40)], 2))
    assert {row.change for row in stored.merge_rows(table, first, BUSINESS).collect()} == {"insert"}
    before = table.versions()
    newer = [business(3, stars=5, name=None), business(3, stars=5, hours={"Monday": "1:0-2:0"}), business(50)]
    second = rows_of("business", lines(spark, newer, 3))
    changes = [tuple(row) for row in stored.merge_rows(table, second, BUSINESS).orderBy("id").collect()]
    assert changes == [("b3", "update", ["hours", "stars"]), ("b50", "insert", None)]
    assert stored.merge_rows(table, second, BUSINESS).count() == 0
    older = rows_of("business", lines(spark, [business(5, stars=3)], 1))
    assert stored.merge_rows(table, older, BUSINESS).count() == 0
    assert sum(table.versions()[bucket] != version for bucket, version in before.items()) <= 2
    expected = latest_per_key(first.unionByName(second).unionByName(older), BUSINESS)
    assert sorted(map(str, table.rows().drop(POSITION).collect())) == sorted(map(str, expected.drop(POSITION).collect()))


def test_erased_users_leave_no_trace(spark, tmp_path):
    users = [("u1", "u2, u3,u2"), ("u2", "None"), ("u3", "u2"), ("u4", "u5 , u1"), ("u5", None)]
    reviews = [("r1", "u1"), ("r2", "u2"), ("r3", "u2"), ("r4", "u9")]
    tables = []
    for schema, key, column, rows in ((USER, "user_id", "friends", users), (REVIEW, "review_id", "user_id", reviews)):
        table = stored.current_table(spark, f"{tmp_path}/{schema.name}", schema)
        frame = spark.createDataFrame(rows, f"{key} string, {column} string")
        rest = [F.lit(None).cast(c.spark_type).alias(c.name) for c in schema.columns if c.name not in (key, column)]
        place = F.struct(F.current_timestamp().alias("file_time"), F.lit("f").alias("src_file"), F.lit(1).cast("long").alias("line_no"))
        stored.merge_rows(table, frame.select(place.alias(POSITION), key, column, *rest).select(POSITION, *schema.names), schema)
        tables.append(table)
    for _ in range(2):
        stored.erase_from(*tables, spark.createDataFrame([("u2",), ("u9",), ("nobody",)], "id string"))
        assert sorted(map(tuple, tables[0].rows().select("user_id", "friends").collect())) == [
            ("u1", "u3"), ("u3", "None"), ("u4", "u5 , u1"), ("u5", None),
        ]
        assert [row.review_id for row in tables[1].rows().collect()] == ["r1"]


def test_shared_reviewers_match_a_count_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "USER_PART", 4)
    random = np.random.default_rng(4)
    pairs = [(f"u{u}", f"b{b}") for u, b in zip(random.integers(0, 12, 150), random.integers(0, 30, 150), strict=True)]
    pairs += [("u1", f"b{b}") for b in range(30)] + [(None, "b1")]
    found = neighbours.shared_reviewers(spark.createDataFrame(pairs, "user_id string, business_id string"))
    by_user = {}
    for user, place in set(pairs) - {(None, "b1")}:
        by_user.setdefault(user, set()).add(place)
    counts = {}
    for places in by_user.values():
        for pair in itertools.combinations(sorted(places), 2):
            counts[pair] = counts.get(pair, 0) + 1
    assert {(row.one, row.other): row.shared for row in found.collect()} == counts


def test_pairs_of_businesses_are_counted_by_number(spark, tmp_path, monkeypatch):
    review = dict.fromkeys(REVIEW.names, "x") | dict.fromkeys(["cool", "stars", "useful", "funny"], 1)
    texts = [json.dumps(review | {"review_id": f"r{i}", "business_id": f"b{i}"}) for i in range(3)]
    lines(spark, texts).write.parquet(f"{tmp_path}/review_lines.parquet")
    counted = []
    count = neighbours.shared_reviewers
    monkeypatch.setattr(neighbours, "shared_reviewers", lambda reviews: counted.append(dict(reviews.dtypes)) or count(reviews))
    found = neighbours.also_reviewed_businesses(spark, str(tmp_path)).collect()
    assert sorted((row.business_id, row["rank"], row.other_id, row.shared) for row in found) == [
        ("b0", 1, "b1", 1), ("b0", 2, "b2", 1), ("b1", 1, "b0", 1), ("b1", 2, "b2", 1), ("b2", 1, "b0", 1), ("b2", 2, "b1", 1),
    ]
    assert counted == [{"user_id": "string", "business_id": "int"}]


def test_nearest_places_match_all_distances(spark):
    random = np.random.default_rng(6)
    spots = [(*random.normal((33, -112), 0.01), ["a", "b"][i % 2 :]) for i in range(40)]
    spots += [(random.uniform(-90, 90), random.uniform(-180, 180), ["b"]) for _ in range(15)]
    spots += [(0.0, 179.999, ["c"]), (0.0, -179.999, ["c", "b"]), (90.0, 10.0, ["c"]), (90.0, -120.0, ["c"]), (5.0, 5.0, ["alone"]), (1.0, 1.0, None)]
    rows = [(f"p{i:02}", float(lat), float(lon), kinds) for i, (lat, lon, kinds) in enumerate(spots)]
    found = neighbours.nearest_of_kind(spark.createDataFrame(rows, "id string, latitude double, longitude double, kinds array<string>"))

    def distance(a, b):
        north, east = math.radians(b[1] - a[1]), math.radians(b[2] - a[2])
        half = math.sin(north / 2) ** 2 + math.cos(math.radians(a[1])) * math.cos(math.radians(b[1])) * math.sin(east / 2) ** 2
        return 2 * 6371 * math.asin(min(1, math.sqrt(half)))

    expected = {}
    for a in rows:
        others = sorted((round(distance(a, b), 6), b[0]) for b in rows if a is not b and set(a[3] or ()) & set(b[3] or ()))
        expected |= {(a[0], rank): other for rank, (_, other) in enumerate(others[:5], 1)}
    assert {(row.id, row.rank): row.other_id for row in found.collect()} == expected


def test_rows_are_numbered_over_several_ranges(spark):
    rows = spark.range(1000).select((F.col("id") % 3).alias("kind"), F.xxhash64("id").alias("size"))
    found = numbered(rows, ["kind"], [F.desc("size")], "number").collect()
    for kind in range(3):
        mine = sorted((row for row in found if row.kind == kind), key=lambda row: -row.size)
        assert [row.number for row in mine] == list(range(1, len(mine) + 1))


def test_queries_over_the_given_tables_agree(spark, sf001):
    history = stored.business_history(spark, sf001).where("valid_to is null").select(*BUSINESS.names)
    latest = latest_per_key(rows_of("business", read_lines(spark, sf001, "business")), BUSINESS).select(*BUSINESS.names)
    assert history.exceptAll(latest).count() == 0 and history.count() == latest.count()
    samples = ingest.reject_samples_by_route(spark, sf001).groupBy("dataset", "route").agg(F.sum("lines").alias("lines"))
    counts = ingest.route_counts(spark, sf001).where("route != 'accepted'")
    assert sorted(map(tuple, samples.collect())) == sorted(map(tuple, counts.collect()))
    results = {row.dataset: row for row in ingest.ingest_all_strict(spark, sf001).collect()}
    bad = {row.dataset for row in counts.where("route in ('missing_key', 'schema_violation')").collect()}
    assert len(results) == 3 and {name for name, row in results.items() if not row.loaded} == bad
