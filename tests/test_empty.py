"""Jobs on tables without rows, and time limits in any session time zone."""

import pytest
from pyspark.sql import functions as F

from quarry.plans import graph, incremental, neighbours, repair, stored
from quarry.schemas import LINE_SCHEMA


@pytest.fixture(scope="module")
def no_lines(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("none"))
    for name in ("business_lines", "review_lines", "user_lines", "business_id_files", "user_id_files"):
        spark.createDataFrame([], LINE_SCHEMA).write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame([], LINE_SCHEMA).withColumn("dataset", F.lit("")).write.parquet(f"{folder}/landings.parquet")
    return folder


@pytest.mark.parametrize(
    "query",
    [
        graph.user_pagerank, stored.business_history, stored.merge_landed_changes,
        stored.erase_users, repair.repair_rejected_reviews, neighbours.also_reviewed_businesses, neighbours.nearest_competitors,
    ],
)
def test_no_rows_give_no_rows(spark, no_lines, query):
    assert query(spark, no_lines).count() == 0


def test_cut_off_is_read_in_utc(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert spark.range(1).select(F.unix_seconds(F.lit(incremental.CUTOFF).cast("timestamp"))).first()[0] == 1656633600
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
