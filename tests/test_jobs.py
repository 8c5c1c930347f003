"""Graph, text, sink and restart jobs: brute-force checks, round trips and held-out accuracy."""

import itertools
import json
import os
import re
from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

from quarry.operators import routing
from quarry.plans import graph, incremental, ingest
from quarry.schemas import BUSINESS, REVIEW
from quarry.sources.tables import read_id_lines, read_lines


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src string, dst string")


def test_components_and_pagerank_match_brute_force(spark):
    pairs = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("g", "h"), ("h", "i"), ("i", "j"), ("j", "k"), ("c", "x")]
    nodes = spark.createDataFrame([(n,) for n in "abcdefghijkxz"], "node string")
    edges = _edges(spark, pairs)
    comps = {r.node: r.component for r in graph.connected_components(nodes, edges).collect()}
    assert comps == {"a": "a", "b": "a", "c": "a", "x": "a", "d": "d", "e": "d", "f": "f", "g": "g", "h": "g",
                     "i": "g", "j": "g", "k": "g", "z": "z"}

    names = sorted("abcdefghijkxz")
    idx = {n: i for i, n in enumerate(names)}
    out = {}
    for s, d in set(pairs):
        out.setdefault(idx[s], []).append(idx[d])
    n = len(names)
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        nxt = np.full(n, 0.15 / n) + 0.85 * sum(r[i] for i in range(n) if i not in out) / n
        for s, ds in out.items():
            for d in ds:
                nxt[d] += 0.85 * r[s] / len(ds)
        r = nxt
    got = {row.node: row.rank for row in graph.pagerank(nodes, edges).collect()}
    assert max(abs(got[k] - r[idx[k]]) for k in names) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_ingest_writes_table_and_rejects_for_every_line(spark, sf01, tmp_path):
    lines = read_lines(spark, sf01, "business")
    table = "business_load_test"
    rejects = str(tmp_path / "rejects")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    ingest.run_business_ingest(spark, lines, table, rejects)
    loaded = spark.table(table).count()
    rejected = spark.read.text(rejects).count()
    assert loaded + rejected == lines.count()
    assert set(os.listdir(rejects)) >= {"route=non_us", "route=undetermined"}
    ingest.run_business_ingest(spark, lines, table, str(tmp_path / "rejects2"))
    assert spark.table(table).count() == 2 * loaded
    assert spark.table(table).schema.names == BUSINESS.names
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def test_restart_after_a_stop_mid_write_loads_each_line_once(spark, sf01, tmp_path):
    lines, ids = read_lines(spark, sf01, "review"), read_id_lines(spark, sf01, "business")
    table, rejects, log = str(tmp_path / "t"), str(tmp_path / "r"), str(tmp_path / "log")
    args = (lambda part: ingest.review_routed(part, ids), lines, REVIEW, table, rejects, log)
    assert incremental.run_restartable_ingest(*args, max_steps=1) is False
    # A stop in the middle of the next step: its partitions are half written, not logged.
    partial = routing.accepted_rows(ingest.review_routed(lines, ids), REVIEW, keep=()).limit(3)
    for unit in range(16):
        stale = partial.withColumn("unit", F.lit(unit)).withColumn("attempt", F.lit("stopped"))
        stale.write.mode("append").partitionBy("unit", "attempt").parquet(table)
    assert incremental.run_restartable_ingest(*args) is True
    got = incremental.restartable_table(spark, table, log, REVIEW)
    want = ingest.ingest_reviews(spark, sf01)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert incremental.restartable_rejects(spark, rejects, log).count() + got.count() == read_lines(spark, sf01, "review").count()


def test_jobs_return_empty_tables_when_no_line_is_accepted(spark, sf001, tmp_path):
    # Made-up broken lines: every one lacks its closing brace.
    reviews = read_lines(spark, sf001, "review").withColumn("value", F.lit('{"business_id":"b1"'))
    ids = read_id_lines(spark, sf001, "business")
    table, rejects, log = str(tmp_path / "t"), str(tmp_path / "r"), str(tmp_path / "log")
    assert incremental.run_restartable_ingest(lambda part: ingest.review_routed(part, ids), reviews, REVIEW, table, rejects, log)
    stored = incremental.restartable_table(spark, table, log, REVIEW)
    assert stored.columns == list(REVIEW.names) and stored.count() == 0

    businesses = read_lines(spark, sf001, "business").withColumn("value", F.lit('{"state":"NV"'))
    args = (BUSINESS, str(tmp_path / "bt"), str(tmp_path / "br"), str(tmp_path / "bm"))
    assert incremental.run_incremental_ingest(ingest.business_routed, businesses, *args)
    assert incremental.committed_rows(spark, args[1], args[3], BUSINESS).count() == 0


def test_replay_loads_rejects_that_are_wanted_now(spark, sf001, tmp_path):
    lines, ids = read_lines(spark, sf001, "review"), read_id_lines(spark, sf001, "business")
    rejects, table, again = str(tmp_path / "r"), str(tmp_path / "t"), str(tmp_path / "again")
    # With no id wanted, every line that has a business id is set aside.
    routing.rejects(ingest.review_routed(lines, ids.limit(0))).select("route", "value").write.partitionBy("route").text(rejects)
    want = ingest.ingest_reviews(spark, sf001)
    for _ in range(2):
        got = incremental.replay_rejects(spark, rejects, routing.NOT_WANTED, ids, table, again)
        assert got.count() > 0 and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_incremental_run_reads_only_new_files(spark, sf01, tmp_path):
    lines = read_lines(spark, sf01, "business")
    first_file = lines.select(F.min("src_file")).first()[0]
    # Made-up second arrival: the same lines under a new file name.
    arrival = lines.withColumn("src_file", F.concat(F.col("src_file"), F.lit(".again")))
    root = str(tmp_path)
    args = (BUSINESS, f"{root}/t", f"{root}/r", f"{root}/m")
    one = incremental.run_incremental_ingest(ingest.business_routed, lines, *args)
    two = incremental.run_incremental_ingest(ingest.business_routed, lines.unionByName(arrival), *args)
    three = incremental.run_incremental_ingest(ingest.business_routed, lines.unionByName(arrival), *args)
    assert one and two and three is None and first_file
    rows = incremental.committed_rows(spark, f"{root}/t", f"{root}/m", BUSINESS)
    accepted = ingest.ingest_business(spark, sf01).count()
    assert rows.where(F.col("run") == one).count() == accepted
    assert rows.where(F.col("run") == two).count() == accepted


def test_landed_files_are_opened_once(spark, sf01, tmp_path):
    lines, landing = read_lines(spark, sf01, "business"), f"{tmp_path}/landing"
    args = (landing, ingest.business_routed, BUSINESS, f"{tmp_path}/t", f"{tmp_path}/r", f"{tmp_path}/m")
    lines.coalesce(1).write.parquet(landing)
    first = incremental.run_landed_ingest(spark, *args)
    assert first and incremental.run_landed_ingest(spark, *args) is None
    # Opening a file of the first run again would fail now.
    for path in (tmp_path / "landing").glob("*.parquet"):
        path.write_bytes(b"not a table any more")
        (path.parent / f".{path.name}.crc").unlink()
    # Made-up second arrival: new lines, and the first file under a new path.
    again = lines.withColumn("src_file", F.concat("src_file", F.lit(".new")))
    again.unionByName(lines).coalesce(1).write.mode("append").parquet(landing)
    second = incremental.run_landed_ingest(spark, *args)
    rows = incremental.committed_rows(spark, f"{tmp_path}/t", f"{tmp_path}/m/files", BUSINESS)
    want = ingest.ingest_business(spark, sf01)
    for run in (first, second):
        got = rows.where(F.col("run") == run).select(*BUSINESS.names)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_text_files_read_as_numbered_lines(spark, tmp_path):
    # Made-up landed files: CRLF endings, blank lines, a byte-order mark, and a file split in blocks.
    texts = {
        "a.json": '{"a":1}\r\n\r\n{"b":2}\n',
        "b.json": "\ufeffid-1\nid-2",
        "c.json": "".join(f'{{"n":{i},"pad":"{"x" * 40}"}}\n' for i in range(3000)),
    }
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode("utf-8"))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        from quarry.sources.tables import read_text_lines

        got = {(r.src_file.rsplit("/", 1)[1], r.line_no): r.value for r in read_text_lines(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = {}
    for name, text in texts.items():
        # The line reader drops a byte-order mark at the start of a file.
        parts = text.removeprefix("\ufeff").split("\n")
        if parts[-1] == "":
            parts = parts[:-1]
        for i, line in enumerate(parts, start=1):
            want[(name, i)] = line
    assert got == want


def test_pagerank_leaves_nothing_persisted(spark):
    before = set(spark.sparkContext._jsc.getPersistentRDDs())
    nodes = spark.createDataFrame([(name,) for name in "abc"], "node string")
    ranks = graph.pagerank(nodes, _edges(spark, [("a", "b"), ("b", "a"), ("c", "a")]))
    assert ranks.count() == 3
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= before
