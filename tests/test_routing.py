"""The Spark routing and typing agree, line by line, with the plain-Python rules."""

import math

import pytest

from quarry.operators import routing
from quarry.plans import ingest
from quarry.schemas import BUSINESS, REVIEW, USER
from quarry.sources.tables import read_id_lines, read_lines

from tests import brute
from tests.conftest import read_pandas


def _cols(schema):
    return [(c.name, "d" if c.type == "FLOAT64" else "s") for c in schema.columns]


def _required(schema):
    return {c.name for c in schema.columns if c.required}


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or (math.isnan(a) and math.isnan(b))
    return a == b


def _check(routed, expected_routes, schema, pdf):
    got = {(r.src_file, r.line_no): r.route for r in routed.select("src_file", "line_no", "route").collect()}
    assert got == expected_routes
    rows = routing.accepted_rows(routed, schema, keep=("src_file", "line_no")).collect()
    by_key = {(r.src_file, r.line_no): tuple(r)[2:] for r in rows}
    values = {(r.src_file, r.line_no): r.value for r in pdf.itertuples()}
    assert len(by_key) == sum(1 for v in expected_routes.values() if v == "accepted")
    for key, row in by_key.items():
        want = brute.typed_row(brute.members(values[key]), _cols(schema))
        assert all(_same(a, b) for a, b in zip(row, want)), (key, row, want)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_business_routes_match_brute_force(spark, sf):
    from tests.conftest import data_root

    base = f"{data_root()}/{sf}"
    pdf = read_pandas(base, "business_lines")
    expected = {
        (r.src_file, r.line_no): brute.business_route(r.value, _cols(BUSINESS), _required(BUSINESS))
        for r in pdf.itertuples()
    }
    routed = ingest.business_routed(read_lines(spark, base, "business"))
    _check(routed, expected, BUSINESS, pdf)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "dataset,field,id_list,schema",
    [("review", "business_id", "business", REVIEW), ("user", "user_id", "user", USER), ("review", "user_id", "user", REVIEW)],
)
def test_id_routes_match_brute_force(spark, sf, dataset, field, id_list, schema):
    from tests.conftest import data_root

    sf01 = f"{data_root()}/{sf}"
    pdf = read_pandas(sf01, f"{dataset}_lines")
    ids = read_pandas(sf01, f"{id_list}_id_files")
    wanted = {brute.id_entry(v) for v in ids.value} - {""}
    expected = {
        (r.src_file, r.line_no): brute.id_route(r.value, field, wanted, _cols(schema), _required(schema))
        for r in pdf.itertuples()
    }
    routed = ingest.id_routed(read_lines(spark, sf01, dataset), read_id_lines(spark, sf01, id_list), field, schema)
    _check(routed, expected, schema, pdf)
