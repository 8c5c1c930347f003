"""Repair of quarantined reviews, compared with plain Python."""

import json
import re

from pyspark.sql import functions as F

from quarry.operators import routing
from quarry.plans import repair
from quarry.plans.ingest import review_routed
from quarry.schemas import FLOAT64, REVIEW
from tests import brute
from tests.conftest import read_pandas

COLUMNS = [(column.name, "d" if column.type == FLOAT64 else "s") for column in REVIEW.columns]
# A made-up review without a fault.
SOUND = dict.fromkeys(REVIEW.names, "x") | {"business_id": "b1", "cool": 1, "stars": 2.5, "useful": 0, "funny": 0}


def expected(text):
    """The repaired row of a line in breach of the schema, or None."""
    members = brute.members(text)
    faults = brute.breaches(members, COLUMNS, REVIEW.names)
    doubles = [name for name, kind in COLUMNS if kind == "d"]
    fixed = []
    for key, kind, value in members:
        if key in doubles and kind == "string" and re.fullmatch(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", value):
            kind = "number"
        if key in REVIEW.names:
            fixed.append((key, kind, value))
    sound = faults and not brute.breaches(fixed, COLUMNS, REVIEW.names)
    return brute.typed_row(fixed, COLUMNS) if sound else None


def made_up(spark, ids, *changes):
    texts = [json.dumps({k: v for k, v in (SOUND | change).items() if v != "absent"}) for change in changes]
    rows = spark.createDataFrame([("f", i, text) for i, text in enumerate(texts)], "src_file string, line_no long, value string")
    return texts, review_routed(rows.withColumn("file_time", F.lit("2022-01-01").cast("timestamp")), ids)


def test_a_line_leaves_the_quarantine_when_its_row_is_loaded(spark, tmp_path):
    ids = spark.createDataFrame([("b1",)], "id string")
    mended = [{"extra": 1}, {"stars": "4.5", "cool": "-1e2"}, {"stars": "3", "extra": {"a": []}}, {"stars": "3", "extra": {"a": []}}]
    kept = [{"stars": text} for text in ("", " 4", "+4", "1,000", "NaN", "04", "4\n", "٣")]
    kept += [{"stars": "4", "text": None}, {"stars": "4", "user_id": "absent"}, {"text": 5}, {"stars": True}]
    texts, routed = made_up(spark, ids, {}, {"stars": "4", "business_id": "unwanted"}, *mended, *kept)
    store = repair.LoadStore(spark, str(tmp_path), REVIEW)
    assert store.rows().count() == store.quarantine().count() == 0
    repair.load(store, routed)
    assert store.rows().count() == 1 and store.quarantine().count() == len(mended) + len(kept)

    # A repair that stopped before it was recorded changes nothing.
    store.rows().write.parquet(f"{tmp_path}/rows/stopped")
    found = repair.repair(store)
    assert sorted(map(tuple, found.collect())) == sorted(expected(text) for text in texts[2 : 2 + len(mended)])
    assert sorted(row.value for row in store.quarantine().collect()) == sorted(texts[2 + len(mended) :])
    assert repair.repair(store).count() == 0
    assert store.rows().count() == 1 + len(mended)

    repair.load(store, made_up(spark, ids, {"stars": "1"}, {"stars": None})[1])
    assert [row.stars for row in repair.repair(store).collect()] == [1.0]
    assert store.quarantine().count() == len(kept) + 1


def test_all_landed_reviews_are_repaired_as_in_plain_python(spark, sf01):
    wanted = {brute.id_entry(value) for value in read_pandas(sf01, "business_id_files")["value"]}
    lines = read_pandas(sf01, "review_lines")["value"]
    broken = [x for x in lines if brute.id_route(x, "business_id", wanted, COLUMNS, REVIEW.names) == routing.SCHEMA_VIOLATION]
    want = [row for row in map(expected, broken) if row]
    assert sorted(map(tuple, repair.repair_rejected_reviews(spark, sf01).collect())) == sorted(want)
    assert want and len(want) < len(broken)
