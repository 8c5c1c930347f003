"""Rules at the edges of text patterns, exports and reads, on small made-up rows."""

import glob

import pytest
from pyspark.sql import functions as F

from quarry import session
from quarry.operators.components import connected_components
from quarry.plans import profile, reports
from quarry.sinks.files import write_records


def test_timestamp_with_a_line_break_is_not_well_formed(spark):
    rows = spark.createDataFrame([("2022-01-01 00:00:00",), ("2022-01-01 00:00:00\n",)], "t string")
    assert [r[0] for r in rows.select(reports.well_formed_timestamp(F.col("t"))).collect()] == [True, False]


@pytest.mark.parametrize("count", [0, 3])
def test_every_exported_file_starts_with_the_header(spark, tmp_path, count):
    rows = spark.range(0, 8, numPartitions=4).where(F.col("id") >= 8 - count).select(F.col("id").cast("string").alias("record"))
    write_records(rows, str(tmp_path / "out"), "a,b")
    files = [open(f).read().split("\n") for f in glob.glob(f"{tmp_path}/out/part-*")]
    assert len(files) == 4 and all(lines[0] == "a,b" for lines in files)
    assert sum(len(lines) - 2 for lines in files) == count


def test_sampled_keys_never_outnumber_their_lines(spark, sf01):
    found = profile.json_key_profile(spark, sf01).collect()
    assert found and all(r.present <= r.valid_lines for r in found)


def test_long_path_is_one_component(spark):
    found = connected_components(spark.range(300).selectExpr("id a", "id + 1 b")).collect()
    assert len(found) == 301 and {r.component for r in found} == {0}


def test_reports_without_text_do_not_shuffle_it(spark, sf001):
    plan = reports.review_stats_by_business(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    packed = [line for line in plan.splitlines() if "max_by" in line]
    assert packed and not any("text, " in line and "useful" in line for line in packed)


def test_cluster_without_shared_checkpoint_folder_is_refused(monkeypatch):
    class Context:
        master = "spark://host:7077"
        getCheckpointDir = staticmethod(lambda: None)
        getConf = staticmethod(lambda: {})

    class Session:
        sparkContext = Context
        conf = {}

    with pytest.raises(ValueError):
        session.checkpoint_dir(Session)
