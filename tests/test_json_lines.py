"""Golden edge cases for the strict JSON reader, id lists, state routing and cell rendering."""

import re

import pytest
from pyspark.sql import functions as F

from quarry.functions import json as strict_json
from quarry.functions.json import escape_nested, is_json_object, json_members, member_fields
from quarry.functions.text import extract_id, extract_state, id_list_entry, state_route
from quarry.operators.routing import route_by_ids, route_by_state
from quarry.operators.shaping import csv_record, plain_record, schema_breaches, typed_columns
from quarry.schemas import Column, LoadSchema

VALIDITY = [
    ('{"a":1}', True),
    ('  {"a":1}  ', True),
    ('{"a":1}\r', True),
    ('{"a" : "b" , "c" : [ ]}', True),
    ('{}', True),
    ('{"a":1,"a":2}', True),
    ('{"a":"\\\\"}', True),
    ('{"a":"\\u00f1\\/"}', True),
    ("", False),
    ("   ", False),
    ("null", False),
    ('"s"', False),
    ("7", False),
    ("true", False),
    ('[{"a":1}]', False),
    ('{"a":1} x', False),
    ('{"a":1}]', False),
    ('{"a":1}}', False),
    ('{"a":1},0]', False),
    ('{"a":1,}', False),
    ("{'a':1}", False),
    ("{a:1}", False),
    ('{"a":NaN}', False),
    ('{"a":1 /*c*/}', False),
    ('{"a":"t\tb"}', False),
    ('{"a":01}', False),
    ('{"a":1.}', False),
    ('{"a":.5}', False),
    ('{"a":+1}', False),
    ('{"a":"\\x"}', False),
    ('{"a":1', False),
    ('\ufeff{"a":1}', False),
]


def _frame(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_validity_follows_rfc_8259(spark):
    rows = _frame(spark, [v for v, _ in VALIDITY]).select("value", is_json_object(F.col("value")).alias("ok")).collect()
    got = {r.value: r.ok for r in rows}
    assert got == dict(VALIDITY)


def test_marker_characters_of_the_line_itself_survive(spark):
    own = "".join(chr(c) for c in range(0xFDD0, 0xFDD8)) + "\ufdd60\ufdd1\ufdd6"
    line = '{"a": {"k' + own + '": "' + own + '\\n\\ufdd1", "n": 1.50}, "b": "' + own + '"}'
    members = json_members(F.col("value"))
    row = _frame(spark, [line]).select(is_json_object(F.col("value")).alias("ok"), members.alias("m")).first()
    assert row.ok
    assert [m.text for m in row.m] == ['{"k' + own + '":"' + own + '\\n\\ufdd1","n":1.50}', own]
    outside = _frame(spark, ['{"a":\ufdd01}', '{"a":1}\ufdd6'])
    assert outside.where(is_json_object(F.col("value"))).count() == 0


def test_members_keep_spelling_escapes_and_order(spark):
    line = '{"a": 4.50, "b": {"z": 1.50, "u":"a\\/b\\u00f1 \\"q\\"", "n":null, "e":"😀"}, "c":[1, 2e3], "d":"x\\u00f1", "a": 7}'
    row = _frame(spark, [line]).select(json_members(F.col("value")).alias("m")).first()
    assert [tuple(m) for m in row.m] == [
        ("a", "number", "4.50"),
        ("b", "object", '{"z":1.50,"u":"a\\/b\\u00f1 \\"q\\"","n":null,"e":"😀"}'),
        ("c", "array", "[1,2e3]"),
        ("d", "string", "xñ"),
        ("a", "number", "7"),
    ]


def test_values_and_cells(spark):
    schema = LoadSchema("t", (Column("s", "STRING"), Column("d", "FLOAT64"), Column("n", "STRING", False)), "s")
    lines = [
        '{"s":"[1]","d":7,"n":[1, 2]}',
        '{"s":4.50,"d":9007199254740993,"n":{"z": 1.50, "u":"a/b", "n":null}}',
        '{"s":true,"d":"4.5","n":null}',
        '{"s":"x,y","d":1}',
    ]
    df = _frame(spark, lines).select(member_fields(json_members(F.col("value"))).alias("f"))
    typed = df.select(*typed_columns(F.col("f"), schema)).collect()
    assert [tuple(r) for r in typed] == [
        ("[1]", 7.0, "\\[1,2\\]"),
        ("4.50", 9007199254740992.0, '\\{\\"z\\":1.50,\\"u\\":\\"a\\/b\\",\\"n\\":null\\}'),
        ("true", None, None),
        ("x,y", 1.0, None),
    ]
    rfc = [r[0] for r in df.select(csv_record(F.col("f"), schema)).collect()]
    assert rfc[0] == '[1],7,"\\[1,2\\]"'
    assert rfc[3] == '"x,y",1,'
    plain = [r[0] for r in df.select(plain_record(F.col("f"), schema)).collect()]
    assert plain[3] == "x,y,1"
    assert plain[2] == "true,4.5,"


def test_schema_breaches(spark):
    schema = LoadSchema("t", (Column("id", "STRING"), Column("n", "FLOAT64", False)), "id")
    lines = ['{"id":"a"}', '{"id":"","n":null}', '{"n":1}', '{"id":null}', '{"id":"a","n":"many"}',
             '{"id":"a","extra":1}', '{"id":"a","extra":null}', '{"id":7}']
    df = _frame(spark, lines).select(schema_breaches(member_fields(json_members(F.col("value"))), schema).alias("b"))
    got = [sorted((b.key_name, b.reason) for b in r.b) for r in df.collect()]
    assert got == [[], [], [("id", "missing")], [("id", "missing")], [("n", "wrong_type")],
                   [("extra", "unknown")], [], [("id", "wrong_type")]]


def test_state_routing_edge_cases(spark):
    cases = {
        '{"state":"AZ"}': "us",
        '{"state" : "az"}': "us",
        '{"state":"PW"}': "us",
        '{"state":"AS"}': "non_us",
        '{"state":"ON"}': "non_us",
        '{"state":"01"}': "non_us",
        '{"state":""}': "undetermined",
        '{"state":null}': "undetermined",
        '{"state":"N Y"}': "undetermined",
        '{"State":"AZ"}': "undetermined",
        "": "undetermined",
        '{"x":{"state":"ON"},"state":"AZ"}': "non_us",
        '{"state":"","x":{"state":"AZ"}}': "us",
    }
    rows = _frame(spark, list(cases)).select("value", state_route(extract_state(F.col("value"))).alias("r")).collect()
    assert {r.value: r.r for r in rows} == cases


def test_routes_before_parsing(spark):
    schema = LoadSchema("t", (Column("state", "STRING"),), "state")
    lines = ['{"state":"AZ"', '{"state":"ON"', '{"state":"AZ"} x', '{"state":"AZ",a:1}', '{"state":"AZ"}']
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)], "src_file string, line_no bigint, value string")
    routed = route_by_state(df, schema).orderBy("line_no").select("route").collect()
    assert [r.route for r in routed] == ["invalid", "non_us", "invalid", "invalid", "accepted"]


def test_id_files_and_id_routing(spark):
    id_lines = spark.createDataFrame([("b-1\r",), ("b_2",), ("b-1",), (" b-3",), ("\ufeffb-4",), ("",)], "value string")
    ids = id_lines.select(id_list_entry(F.col("value")).alias("id")).where(F.col("id") != "").distinct()
    assert sorted(r.id for r in ids.collect()) == [" b-3", "b-1", "b-4", "b_2"]
    schema = LoadSchema("t", (Column("business_id", "STRING"),), "business_id")
    lines = ['{"business_id":"b-1"}', '{"business_id":"b-1"}', '{"business_id":"B-1"}', '{"business_id":"b-3"}',
             '{"business_id":"b_2"', '{"business_id":"b-9"', '{"business_id":7}', '{"business_id":"a.b"}', "{}", ""]
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)], "src_file string, line_no bigint, value string")
    routed = route_by_ids(df, ids, "business_id", schema).orderBy("line_no").select("route").collect()
    assert [r.route for r in routed] == ["accepted", "accepted", "not_wanted", "not_wanted", "invalid", "not_wanted",
                                         "missing_key", "missing_key", "missing_key", "missing_key"]


@pytest.mark.parametrize("text,escaped", [('{"a":[1]}', '\\{\\"a\\":\\[1\\]\\}'), ("a\\/b,c", "a\\\\/b,c")])
def test_escape_nested(spark, text, escaped):
    assert _frame(spark, [text]).select(escape_nested(F.col("value"))).first()[0] == escaped


def test_extract_id_skips_unfit_values(spark):
    lines = ['{"user_id":" u1","x":{"user_id":"u-2"}}', '{"user_id":7}', '{"user_id":"ü"}', '{"user_id":"a.b"}']
    got = [r[0] for r in _frame(spark, lines).select(extract_id(F.col("value"), "user_id")).collect()]
    assert got == ["u-2", None, None, None]


def test_id_joins_split_lines_exactly(spark):
    from quarry.operators.routing import anti_join_ids, key_by_id, project_values, semi_join_ids
    from quarry.sources.tables import union_id_sets

    lines = spark.createDataFrame(
        [('{"user_id":"u1"}',), ('{"user_id":"u1"}',), ('{"user_id":"U1"}',), ('{"user_id":"u2"}',), ("{}",)], "value string"
    )
    keyed = key_by_id(lines, "user_id").where(F.col("id").isNotNull())
    ids = union_id_sets(spark.createDataFrame([("u1",), ("u3",)], "id string"), spark.createDataFrame([("u1",)], "id string"))
    kept = sorted(r.value for r in project_values(semi_join_ids(keyed, ids)).collect())
    left = sorted(r.value for r in project_values(anti_join_ids(keyed, ids)).collect())
    assert kept == ['{"user_id":"u1"}', '{"user_id":"u1"}']
    assert left == ['{"user_id":"U1"}', '{"user_id":"u2"}']
    none = anti_join_ids(keyed, spark.createDataFrame([], "id string")).count()
    assert none == keyed.count()


def test_validity_patterns_name_every_character():
    # Java tests a range in a character class anew for each character of a line, which took most of the parse.
    for pattern in (strict_json._ALLOWED_OUTSIDE_STRINGS, strict_json._WELL_FORMED_STRING):
        assert not re.search(r"(?<!\\)-", pattern)


def test_empty_strings_and_numbers_are_told_apart(spark):
    line = '{"a": "", "b": {"x": "", "y": -1.50e3, "z": ["1", 1, "-"]}, "c": "12", "d": 12, "a": 0}'
    members = _frame(spark, [line]).select(json_members(F.col("value")).alias("m")).first().m
    assert [(m.key, m.kind, m.text) for m in members] == [
        ("a", "string", ""), ("b", "object", '{"x":"","y":-1.50e3,"z":["1",1,"-"]}'), ("c", "string", "12"), ("d", "number", "12"), ("a", "number", "0"),
    ]
