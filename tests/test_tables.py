"""Queries over the sample tables, compared with DuckDB SQL or plain-Python versions."""

import math
import os
import re
from collections import Counter, defaultdict

import duckdb
import pandas as pd
import pytest

from quarry.plans import current, export, ingest, lines, profile, reports
from quarry.schemas import BUSINESS, REVIEW, USER

from tests import brute
from tests.conftest import read_pandas

TABLES = ["business_lines", "review_lines", "user_lines", "business_id_files", "user_id_files"]


def _duck(base):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t + '.parquet')}')")
    return con


def _rows(df, cols=None):
    pdf = df.toPandas()
    cols = cols or list(pdf.columns)
    return sorted(tuple(None if (isinstance(v, float) and math.isnan(v)) else v for v in r) for r in pdf[cols].itertuples(index=False))


@pytest.mark.parametrize(
    "query,sql",
    [
        (lines.route_by_state, lines.ROUTE_BY_STATE_SQL),
        (lines.key_by_id, lines.KEY_BY_ID_SQL),
        (lines.load_wanted_ids, lines.LOAD_WANTED_IDS_SQL),
        (lines.concat_lines, lines.CONCAT_LINES_SQL),
    ],
)
def test_queries_match_equivalent_sql(spark, sf01, query, sql):
    got = query(spark, sf01)
    want = _duck(sf01).execute(sql).df()
    assert _rows(got, list(want.columns)) == sorted(tuple(None if v is None or (isinstance(v, float) and math.isnan(v)) else v for v in r) for r in want.itertuples(index=False))


def _columns(schema):
    return [(c.name, "d" if c.type == "FLOAT64" else "s") for c in schema.columns]


def test_infer_schema_and_key_profile_match_brute_force(spark, sf01):
    got = {(r.dataset, r.name): r for r in profile.json_key_profile(spark, sf01).collect()}
    types = {(r.dataset, r.name): (r.type, r.mode) for r in profile.infer_schema(spark, sf01).collect()}
    left_out = profile.discover_schemas(spark, sf01)[1]
    for dataset in ("business", "review", "user"):
        pdf = read_pandas(sf01, f"{dataset}_lines")
        parsed = [brute.members(v) for v in pdf.value]
        valid = [m for m in parsed if m is not None]
        assert left_out[dataset] == len(parsed) - len(valid) > 0
        kinds = defaultdict(Counter)
        for ms in valid:
            for key in dict.fromkeys(k for k, _, _ in ms):
                kinds[key][brute.last(ms, key)[1]] += 1
        assert {k for d, k in got if d == dataset} == set(kinds)
        for key, c in kinds.items():
            row = got[(dataset, key)]
            assert (row.present, row.nulls, row.strings, row.numbers, row.booleans, row.objects, row.arrays, row.valid_lines) == (
                sum(c.values()), c["null"], c["string"], c["number"], c["boolean"], c["object"], c["array"], len(valid)
            )
            seen = {"boolean": "BOOL", "number": "FLOAT64", "string": "STRING", "object": "STRING", "array": "STRING"}
            found = {seen[k] for k in c if k != "null"}
            want_type = found.pop() if len(found) == 1 else "STRING"
            want_mode = "REQUIRED" if sum(c.values()) - c["null"] == len(valid) else "NULLABLE"
            assert types[(dataset, key)] == (want_type, want_mode)


def test_schema_drift_lists_each_difference(spark, sf01):
    drift = profile.schema_drift_report(spark, sf01).toPandas()
    found = {(r.dataset, r.name): (r.type, r.mode) for r in profile.infer_schema(spark, sf01).collect()}
    for dataset, schema in (("business", BUSINESS), ("review", REVIEW), ("user", USER)):
        declared = {c.name: c for c in schema.columns}
        names = {n for d, n in found if d == dataset} | set(declared)
        for name in names:
            issues = set(drift[(drift.dataset == dataset) & (drift.name == name)].issue)
            want = set()
            if name not in declared:
                want.add("undeclared")
            elif (dataset, name) not in found:
                want.add("missing")
            else:
                ftype, fmode = found[(dataset, name)]
                if ftype != declared[name].type:
                    want.add("type")
                if declared[name].required and fmode == "NULLABLE":
                    want.add("mode")
            assert issues == want, (dataset, name)


def _latest(pdf, schema, key, qualifies):
    best = {}
    for r in pdf.sort_values(["file_time", "src_file", "line_no"]).itertuples():
        ms = brute.members(r.value)
        if ms is None or not qualifies(r.value, ms):
            continue
        row = brute.typed_row(ms, _columns(schema))
        best[row[schema.names.index(key)]] = row
    return best


def test_current_tables_match_brute_force(spark, sf01):
    def review_ok(value, ms):
        row = brute.typed_row(ms, _columns(REVIEW))
        return not brute.breaches(ms, _columns(REVIEW), set(REVIEW.names)) and row[0] != ""

    want = _latest(read_pandas(sf01, "review_lines"), REVIEW, "review_id", review_ok)
    got = {r.review_id: tuple(r) for r in current.upsert_reviews_latest(spark, sf01).collect()}
    assert got == want

    def business_ok(value, ms):
        required = {c.name for c in BUSINESS.columns if c.required}
        return brute.business_route(value, _columns(BUSINESS), required) == "accepted"

    want = _latest(read_pandas(sf01, "business_lines"), BUSINESS, "business_id", business_ok)
    got = {r.business_id: tuple(r) for r in current.upsert_business_latest(spark, sf01).collect()}
    assert got == want


def test_merge_latest_is_idempotent_and_order_free(spark, sf01, tmp_path):
    rows = current.business_rows(spark, sf01)
    first = rows.where("line_no % 2 = 0")
    rest = rows.where("line_no % 2 = 1")
    table = str(tmp_path / "business")
    current.merge_latest(spark, rest, table, BUSINESS)
    current.merge_latest(spark, first, table, BUSINESS)
    merged = current.merge_latest(spark, rows, table, BUSINESS).drop("_position")
    assert _rows(merged) == _rows(current.upsert_business_latest(spark, sf01))


def test_reports_match_pandas(spark, sf01):
    biz = current.upsert_business_latest(spark, sf01).toPandas()
    rev = current.upsert_reviews_latest(spark, sf01).toPandas()
    users = current.upsert_users_latest(spark, sf01).toPandas()

    by_state = biz.assign(state=biz.state.str.upper()).groupby("state").agg(
        businesses=("business_id", "nunique"), open_businesses=("is_open", lambda s: int((s == 1).sum()))
    )
    got = {r.state: (r.businesses, r.open_businesses) for r in reports.business_count_by_state(spark, sf01).collect()}
    assert got == {s: (int(r.businesses), int(r.open_businesses)) for s, r in by_state.iterrows()}

    per_user = rev.groupby("user_id").agg(reviews=("review_id", "count"), businesses=("business_id", "nunique")).reset_index()
    per_user = per_user.sort_values(["reviews", "user_id"], ascending=[False, True], key=lambda s: s if s.name != "user_id" else s.map(lambda x: x.encode())).head(100)
    got = [(r.rank, r.user_id, r.reviews, r.businesses) for r in reports.top_reviewers(spark, sf01).orderBy("rank").collect()]
    assert got == [(i + 1, r.user_id, r.reviews, r.businesses) for i, r in enumerate(per_user.itertuples())]

    cats = Counter()
    for c in biz.categories.dropna():
        cats.update({p.strip() for p in c.split(",")} - {""})
    assert {r.category: r.businesses for r in reports.category_counts(spark, sf01).collect()} == dict(cats)

    ids = set(users.user_id)
    friends = {u: {p.strip() for p in (f or "").split(",")} - {"", "None"} for u, f in zip(users.user_id, users.friends)}
    got = {r.user_id: (r.friends, r.known_friends) for r in reports.friend_counts(spark, sf01).collect()}
    assert got == {u: (len(f), len(f & ids)) for u, f in friends.items()}
    pairs = {tuple(sorted((u, f))) for u, fs in friends.items() for f in fs if f != u and f in friends and u in friends[f]}
    assert {(r.user_a, r.user_b) for r in reports.reciprocal_friends(spark, sf01).collect()} == pairs

    pattern = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", re.A)

    def well_formed(d):
        if d is None or not pattern.match(d):
            return False
        try:
            pd.Timestamp(d)
            return pd.Timestamp(d).strftime("%Y-%m-%d %H:%M:%S") == d
        except ValueError:
            return False

    want = {r.review_id for r in rev.itertuples() if not well_formed(r.date)}
    assert {r.review_id for r in reports.bad_review_dates(spark, sf01).collect()} == want


def test_csv_records_and_merge_round_trip(spark, sf01, tmp_path):
    users = read_pandas(sf01, "user_lines")
    want = {}
    for r in users.itertuples():
        ms = brute.members(r.value)
        if ms is not None:
            cells = [brute.csv_cell(brute.as_string(brute.last(ms, n))) for n in USER.names]
            want[(r.src_file, r.line_no)] = ",".join(cells)
    got = {(r.src_file, r.line_no): r.record for r in lines.json_to_csv(spark, sf01).collect()}
    assert got == want

    records = export.export_business_csv(spark, sf01)
    shards, merged = str(tmp_path / "shards"), str(tmp_path / "merged")
    from quarry.sinks.files import read_csv_records, write_records

    write_records(records.repartition(3), shards, export.HEADER)
    assert len([f for f in os.listdir(shards) if f.startswith("part-")]) == 3
    export.merge_shards(spark, shards, merged, files=1)
    files = [f for f in os.listdir(merged) if f.startswith("part-")]
    assert len(files) == 1
    with open(os.path.join(merged, files[0]), encoding="utf-8") as fh:
        assert fh.readline().rstrip("\n") == export.HEADER
    back = [r.record for r in read_csv_records(spark, merged, len(BUSINESS.names)).collect()]
    assert back.count(export.HEADER) == 1
    assert sorted(r for r in back if r != export.HEADER) == sorted(r.record for r in records.collect())


def test_repeated_keys_and_escaped_nested_match_brute_force(spark, sf01):
    got = {(r.dataset, r.src_file, r.line_no, r.key_name): (r.occurrences, r.last_value)
           for r in lines.repeated_key_lines(spark, sf01).collect()}
    want = {}
    for dataset in ("business", "review", "user"):
        for r in read_pandas(sf01, f"{dataset}_lines").itertuples():
            if brute.parse(r.value) is None:
                continue
            raws = brute.raw_members(r.value)
            names = [k for k, _ in raws]
            for key in dict.fromkeys(names):
                if names.count(key) > 1:
                    want[(dataset, r.src_file, r.line_no, key)] = (names.count(key), [v for k, v in raws if k == key][-1])
    assert got == want

    nested = {(r.src_file, r.line_no): (r.attributes, r.hours) for r in lines.escape_nested_json(spark, sf01).collect()}
    for r in read_pandas(sf01, "business_lines").itertuples():
        ms = brute.members(r.value)
        if ms is None:
            assert (r.src_file, r.line_no) not in nested
            continue

        def render(m):
            if m is None or m[1] in ("null", "number", "boolean"):
                return None
            return brute.escape_nested(m[2]) if m[1] in ("object", "array") else m[2]

        assert nested[(r.src_file, r.line_no)] == (render(brute.last(ms, "attributes")), render(brute.last(ms, "hours")))


def test_reviewer_counts_and_length_quantiles(spark, sf01):
    rev = current.upsert_reviews_latest(spark, sf01).toPandas()
    exact = rev.groupby("business_id").user_id.nunique().to_dict()
    got = {r.business_id: r.reviewers for r in reports.approx_distinct_reviewers_per_business(spark, sf01).collect()}
    assert got == exact

    lengths = rev.assign(n=rev.text.map(len))
    for r in reports.approx_review_length_quantiles(spark, sf01).collect():
        group = sorted(lengths[lengths.stars == r.stars].n)
        assert r.reviews == len(group)
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = q * len(group)
            ranks = [i + 1 for i, v in enumerate(group) if v == value]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(group) + 1


def test_more_reports_match_pandas(spark, sf01):
    rev = current.upsert_reviews_latest(spark, sf01).toPandas()
    users = current.upsert_users_latest(spark, sf01).toPandas()

    months = rev[rev.date.str.match(r"^\d{4}-(0[1-9]|1[0-2])-", na=False)].assign(month=lambda d: d.date.str[:7])
    want = {m: (len(g), g.stars.mean(), g.user_id.nunique()) for m, g in months.groupby("month")}
    got = {r.month: (r.reviews, r.avg_stars, r.reviewers) for r in reports.monthly_review_volume(spark, sf01).collect()}
    assert got.keys() == want.keys()
    assert all(got[m][0] == want[m][0] and abs(got[m][1] - want[m][1]) < 1e-9 and got[m][2] == want[m][2] for m in want)

    years = Counter()
    for e in users.elite:
        years.update({int(p.strip()) for p in (e or "").split(",") if re.fullmatch(r"[0-9]{4}", p.strip())})
    assert {r.year: r.users for r in reports.elite_users_by_year(spark, sf01).collect()} == dict(years)

    words = defaultdict(Counter)
    for s, t in zip(rev.stars, rev.text):
        words[s].update(w.lower() for w in re.findall(r"[^\W_]+", t))
    got = {(r.stars, r.rank): (r.word, r.occurrences) for r in reports.top_words_by_stars(spark, sf01).collect()}
    for s, c in words.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:20]
        assert [got[(s, i + 1)] for i in range(len(ranked))] == ranked

    stamp = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", re.A)

    def real(d):
        try:
            return bool(stamp.match(d)) and pd.Timestamp(d).strftime("%Y-%m-%d %H:%M:%S") == d
        except ValueError:
            return False

    firsts = rev[rev.date.map(real)].sort_values(["date", "review_id"]).groupby("user_id").head(1)
    want = {r.user_id: (r.review_id, r.business_id, r.date, r.stars) for r in firsts.itertuples()}
    got = {r.user_id: (r.review_id, r.business_id, r.date, r.stars) for r in reports.user_first_review(spark, sf01).collect()}
    assert got == want


def test_hours_and_id_file_report_match_brute_force(spark, sf01):
    pdf = read_pandas(sf01, "business_lines").sort_values(["file_time", "src_file", "line_no"])
    required = {c.name for c in BUSINESS.columns if c.required}
    latest = {}
    for r in pdf.itertuples():
        if brute.business_route(r.value, _columns(BUSINESS), required) == "accepted":
            ms = brute.members(r.value)
            latest[brute.as_string(brute.last(ms, "business_id"))] = brute.last(ms, "hours")
    want = {}
    for bid, hours in latest.items():
        if hours is None or hours[1] != "object":
            continue
        obj = dict(brute.parse(hours[2]))
        for day, span in obj.items():
            m = re.fullmatch(r"([0-9]{1,2}):([0-9]{1,2})-([0-9]{1,2}):([0-9]{1,2})", span) if isinstance(span, str) else None
            if m and int(m[1]) <= 23 and int(m[2]) <= 59 and int(m[3]) <= 23 and int(m[4]) <= 59:
                want[(bid, day)] = (f"{int(m[1]):02d}:{int(m[2]):02d}", f"{int(m[3]):02d}:{int(m[4]):02d}")
    got = {(r.business_id, r.day): (r.open, r.close) for r in reports.business_hours_by_day(spark, sf01).collect()}
    assert got == want

    report = {r.src_file: r for r in reports.id_file_report(spark, sf01).collect()}
    for list_name, field in (("business", "business_id"), ("user", "user_id")):
        ids = read_pandas(sf01, f"{list_name}_id_files")
        seen = {brute.id_of(v, field) for v in read_pandas(sf01, f"{list_name}_lines").value} - {None}
        for src, g in ids.groupby("src_file"):
            entries = [brute.id_entry(v) for v in g.value]
            distinct = {e for e in entries if e}
            row = report[src]
            assert (row.list, row.lines, row.blank, row.distinct_ids, row.matched) == (
                list_name, len(entries), sum(1 for e in entries if e == ""), len(distinct), len(distinct & seen)
            )
            assert row.spaced == sum(1 for e in entries if e != e.strip(" \t\n\r\f\v"))


def test_join_reports_match_pandas(spark, sf01):
    biz = current.upsert_business_latest(spark, sf01).toPandas().assign(state=lambda d: d.state.str.upper())
    rev = current.upsert_reviews_latest(spark, sf01).toPandas()
    users = current.upsert_users_latest(spark, sf01).toPandas()
    b = biz.set_index("business_id")
    u = users.set_index("user_id")

    facts = {r.review_id: (r.business_name, r.state, r.user_name) for r in reports.review_facts(spark, sf01).collect()}
    assert facts == {
        r.review_id: (
            b.name.get(r.business_id), b.state.get(r.business_id), u.name.get(r.user_id)
        )
        for r in rev.itertuples()
    }

    joined = rev[rev.business_id.isin(b.index)].assign(state=lambda d: d.business_id.map(b.state))
    want = {s: (len(g), g.stars.mean(), g.business_id.nunique(), g.user_id.nunique()) for s, g in joined.groupby("state")}
    got = {r.state: (r.reviews, r.avg_stars, r.businesses, r.reviewers) for r in reports.review_stats_by_state(spark, sf01).collect()}
    assert got.keys() == want.keys()
    assert all(got[s][0] == want[s][0] and abs(got[s][1] - want[s][1]) < 1e-9 and got[s][2:] == want[s][2:] for s in want)

    counts = rev.groupby("business_id").size()
    mismatch = {bid: (row.review_count, int(counts.get(bid, 0))) for bid, row in b.iterrows() if row.review_count != counts.get(bid, 0)}
    got = {r.business_id: (r.declared, r.loaded_reviews) for r in reports.review_count_mismatch(spark, sf01).collect()}
    assert got == mismatch

    ranked = biz.assign(reviews=biz.business_id.map(counts).fillna(0).astype(int))
    want = {}
    for state, g in ranked.groupby("state"):
        top = sorted(g.itertuples(), key=lambda r: (-r.reviews, r.business_id.encode()))[:10]
        want.update({(state, i + 1): (r.business_id, r.reviews) for i, r in enumerate(top)})
    got = {(r.state, r.rank): (r.business_id, r.reviews) for r in reports.top_businesses_per_state(spark, sf01).collect()}
    assert got == want

    per_user = rev.groupby("user_id").agg(n=("review_id", "count"), avg=("stars", "mean"))
    want = set()
    for uid, row in u.iterrows():
        n = int(per_user.n.get(uid, 0))
        avg = per_user.avg.get(uid)
        if row.review_count != n or (n > 0 and abs(row.average_stars - avg) > 0.5):
            want.add(uid)
    assert {r.user_id for r in reports.user_review_count_mismatch(spark, sf01).collect()} == want

    wanted = {brute.id_entry(v) for v in read_pandas(sf01, "business_id_files").value} - {""}
    loaded = {r.business_id for r in ingest.ingest_reviews(spark, sf01).collect()}
    seen = Counter(brute.id_of(v, "business_id") for v in read_pandas(sf01, "review_lines").value)
    want = {i: seen.get(i, 0) for i in wanted - loaded}
    assert {r.id: r.seen_lines for r in reports.wanted_ids_unmatched(spark, sf01).collect()} == want


def test_chains_orphans_and_versions_match_brute_force(spark, sf01):
    users_want = _latest(
        read_pandas(sf01, "user_lines"),
        USER,
        "user_id",
        lambda value, ms: brute.id_of(value, "user_id") is not None
        and not brute.breaches(ms, _columns(USER), set(USER.names)),
    )
    assert {r.user_id: tuple(r) for r in current.upsert_users_latest(spark, sf01).collect()} == users_want

    required = {c.name for c in BUSINESS.columns if c.required}
    biz_lines = read_pandas(sf01, "business_lines")
    accepted_ids = {
        brute.as_string(brute.last(brute.members(v), "business_id"))
        for v in biz_lines.value
        if brute.business_route(v, _columns(BUSINESS), required) == "accepted"
    }
    want = Counter()
    for v in read_pandas(sf01, "review_lines").value:
        if brute.id_route(v, "business_id", accepted_ids, _columns(REVIEW), set(REVIEW.names)) == "accepted":
            want[brute.typed_row(brute.members(v), _columns(REVIEW))] += 1
    assert Counter(tuple(r) for r in ingest.ingest_us_reviews(spark, sf01).collect()) == want

    known_business = {
        brute.as_string(brute.last(ms, "business_id"))
        for ms in map(brute.members, biz_lines.value)
        if ms is not None and not brute.breaches(ms, _columns(BUSINESS), required)
    }
    rev = current.upsert_reviews_latest(spark, sf01).toPandas()
    want = {
        r.review_id: (r.business_id not in known_business, r.user_id not in users_want)
        for r in rev.itertuples()
        if r.business_id not in known_business or r.user_id not in users_want
    }
    got = {r.review_id: (r.missing_business, r.missing_user) for r in reports.orphan_reviews(spark, sf01).collect()}
    assert got == want

    versions = Counter()
    first = {}
    for r in read_pandas(sf01, "review_lines").sort_values(["file_time", "src_file", "line_no"]).itertuples():
        ms = brute.members(r.value)
        if ms is None or brute.breaches(ms, _columns(REVIEW), set(REVIEW.names)):
            continue
        row = brute.typed_row(ms, _columns(REVIEW))
        if row[0] == "":
            continue
        versions[row] += 1
        first.setdefault(row, r.src_file)
    got = {tuple(r)[:9]: (r.copies, r.first_file) for r in current.dedupe_review_lines(spark, sf01).collect()}
    assert got == {row: (n, first[row]) for row, n in versions.items()}
