"""Strict, exact reading of one JSON text per row, as Spark column expressions.

Spark's JSON functions are lenient in ways an ingest cannot accept (single
quotes, raw control characters, trailing text) and they rewrite what they
return (``4.50`` becomes ``4.5``, ``\\/`` becomes ``/``).  The expressions here
combine several built-ins so that every line is judged by RFC 8259 and every
top-level value keeps its input spelling, while all work stays in the JVM:

* validity: the line is one complete JSON value (two ``json_array_length``
  probes), it starts with ``{``, and once every well-formed double-quoted
  string is removed only structural characters, numbers and literals remain;
* members: the line is read twice by ``from_json`` into a string map, once as
  it is (decoded string values) and once after escapes, strings and numbers
  have been wrapped in private markers (types, number spelling, original
  escapes inside nested values).

The markers are Unicode noncharacters U+FDD1..U+FDD6, which the standard
reserves for internal use.  Where a line holds one itself, a spelling of two
characters stands for it until the text is put together again.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Markers, all Unicode noncharacters.
ESC = "\ufdd1"  # a backslash that starts an escape other than \" and \\
QUO = "\ufdd2"  # the escape \"
BSL = "\ufdd3"  # the escape \\
STR = "\ufdd5"  # starts every string, and ends every number that was turned into a string
OWN = "\ufdd6"  # with a digit: one of these characters in the line itself

# OWN comes first when texts are protected, and last when they are restored.
_PROTECTED = {OWN: OWN + "6", ESC: OWN + "1", QUO: OWN + "2", BSL: OWN + "3", STR: OWN + "5"}
#: The first two UTF-8 bytes of all of them.
_MARKER_START = STR.encode()[:2]

# JSON value kinds reported for each member.
KINDS = ("null", "string", "number", "boolean", "object", "array")

# Character classes name each character: Java looks these up in a table, but tests ranges one by one.
_CONTROL = "".join(f"\\x{code:02x}" for code in range(32))
_ALLOWED_OUTSIDE_STRINGS = r"^[ \t\n\r{}\[\]:,0123456789.+\-Eaeflnrstu]*+$"
_WELL_FORMED_STRING = rf'"[^"\\{_CONTROL}]*+"'
_STRING_OR_NUMBER = r'"([^"]*+)"|(-?[0-9][0-9.eE+\-]*+)'
_SURROGATE_RUN = r"(?:\\u[dD][89a-fA-F][0-9a-fA-F]{2})+"


def _protect_markers(value: Column) -> Column:
    """Spell marker characters of the line itself so that none is taken for a marker."""
    spelled = value
    for character, spelling in _PROTECTED.items():
        spelled = F.replace(spelled, F.lit(character), F.lit(spelling))
    return F.when(F.contains(value.cast("binary"), F.lit(_MARKER_START)), spelled).otherwise(value)


def mark_escapes(value: Column) -> Column:
    """Replace every valid escape by a marker, so no backslash is left.

    Pairs of backslashes go first, left to right, which keeps ``\\\\"`` (an
    escaped backslash, then the closing quote) apart from ``\\"``.  Invalid
    escapes keep their backslash and later fail the validity test.
    """
    protected = _protect_markers(value)
    c = F.replace(protected, F.lit("\\\\"), F.lit(BSL))
    c = F.replace(c, F.lit('\\"'), F.lit(QUO))
    c = F.regexp_replace(c, r"\\(?=[/bfnrt]|u[0-9a-fA-F]{4})", ESC)
    return F.when(value.contains("\\"), c).otherwise(protected)


def is_json_object(value: Column, escaped: Column | None = None) -> Column:
    """True when the text is exactly one JSON object by RFC 8259, else False.

    White space (space, tab, LF, CR) may surround it.  Arrays and scalar
    roots, blank text, trailing text, trailing commas, unquoted keys, single
    quotes, NaN, comments and raw control characters are all rejected.
    Never NULL.
    """
    escaped = mark_escapes(value) if escaped is None else escaped
    residue = F.regexp_replace(escaped, _WELL_FORMED_STRING, "")
    starts_with_object = value.rlike(r"^[ \t\n\r]*+\{")
    one_value = (F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1) & (
        F.json_array_length(F.concat(F.lit("["), value, F.lit(",0]"))) == 2
    )
    lexically_strict = residue.rlike(_ALLOWED_OUTSIDE_STRINGS)
    return F.coalesce(starts_with_object & lexically_strict & one_value, F.lit(False))


def _restore_supplementary(text: Column) -> Column:
    """Turn the \\uD8xx\\uDCxx escapes Spark's JSON writer emits back into characters.

    Once the input's own escapes are markers, any backslash in re-written text
    comes from the writer, which escapes characters outside the BMP.
    """
    parts = F.split(text, _SURROGATE_RUN)
    chars = F.transform(
        F.regexp_extract_all(text, F.lit(_SURROGATE_RUN), 0),
        lambda run: F.decode(F.unhex(F.regexp_replace(run, r"\\u", "")), "UTF-16BE"),
    )
    joined = F.array_join(
        F.zip_with(parts, chars, lambda p, ch: F.concat(p, F.coalesce(ch, F.lit("")))), ""
    )
    return F.when(text.contains("\\u"), joined).otherwise(text)


def _unmark_nested(text: Column) -> Column:
    """Compact JSON text of a nested value, with the input's escapes and spelling."""
    t = F.regexp_replace(text, f'"([^"{STR}]++){STR}"', "$1")
    t = F.replace(t, F.lit(STR), F.lit(""))
    t = _restore_supplementary(t)
    t = F.replace(t, F.lit(BSL), F.lit("\\\\"))
    t = F.replace(t, F.lit(QUO), F.lit('\\"'))
    t = F.replace(t, F.lit(ESC), F.lit("\\"))
    for character, spelling in reversed(_PROTECTED.items()):
        t = F.replace(t, F.lit(spelling), F.lit(character))
    return t


def json_members(value: Column, escaped: Column | None = None, json_text: bool = False) -> Column:
    """Top-level members of a JSON object line, in input order, repeats kept.

    Returns ``array<struct<key string, kind string, text string>>`` where
    ``kind`` is one of :data:`KINDS` and ``text`` is the decoded string, the
    number as spelled, ``true``/``false``, or the compact JSON text of an
    object or array (input key order, escapes and number spelling kept, no
    white space); NULL for JSON null.  With ``json_text`` every value is
    given as its compact JSON text instead (strings quoted with their input
    escapes, ``null`` for null).  Only meaningful for valid lines.
    """
    escaped = mark_escapes(value) if escaped is None else escaped
    # Of the two groups one is empty, so one pass marks both strings and numbers.
    all_marked = F.regexp_replace(escaped, _STRING_OR_NUMBER, f'"$2{STR}$1"')
    marked = F.map_entries(F.from_json(all_marked, "map<string,string>"))
    decoded = F.map_entries(F.from_json(value, "map<string,string>"))

    def member(m: Column, d: Column) -> Column:
        raw = m["value"]
        kind = (
            F.when(raw.isNull(), F.lit("null"))
            .when(raw.startswith(STR), F.lit("string"))
            .when(raw.endswith(STR), F.lit("number"))
            .when(raw.startswith("{"), F.lit("object"))
            .when(raw.startswith("["), F.lit("array"))
            .otherwise(F.lit("boolean"))
        )
        if json_text:
            string_text = F.concat(F.lit('"'), _unmark_nested(F.substring(raw, 2, 1 << 30)), F.lit('"'))
            null_text = F.lit("null")
        else:
            string_text = d["value"]
            null_text = F.lit(None).cast("string")
        text = (
            F.when(raw.isNull(), null_text)
            .when(raw.startswith(STR), string_text)
            .when(raw.endswith(STR), F.replace(raw, F.lit(STR), F.lit("")))
            .when(raw.startswith("{") | raw.startswith("["), _unmark_nested(raw))
            .otherwise(raw)
        )
        return F.struct(d["key"].alias("key"), kind.alias("kind"), text.alias("text"))

    return F.zip_with(marked, decoded, member)


def last_member(members: Column, key: str | Column) -> Column:
    """The last member named ``key`` (the value a reader keeps), or NULL."""
    key_col = F.lit(key) if isinstance(key, str) else key
    return F.try_element_at(F.filter(members, lambda m: m["key"] == key_col), F.lit(-1))


def distinct_members(members: Column) -> Column:
    """One member per key, its last occurrence, in the order of those occurrences."""
    keys = F.transform(members, lambda m: m["key"])
    reversed_keys = F.reverse(keys)
    return F.filter(
        members,
        lambda m, i: i == F.size(members) - F.array_position(reversed_keys, m["key"]),
    )


def member_fields(members: Column) -> Column:
    """Map from key to ``struct<kind, text>`` of its last value (what a reader keeps)."""
    keys = F.transform(members, lambda m: m["key"])
    repeated = F.size(F.array_distinct(keys)) < F.size(keys)
    last = F.when(repeated, distinct_members(members)).otherwise(members)
    return F.map_from_entries(
        F.transform(
            last,
            lambda m: F.struct(
                m["key"].alias("key"),
                F.struct(m["kind"].alias("kind"), m["text"].alias("text")).alias("value"),
            ),
        )
    )


def json_value_type(kind: Column) -> Column:
    """Load type of a JSON value kind: ``BOOL``, ``FLOAT64``, ``STRING``; NULL for null."""
    return (
        F.when(kind == "boolean", F.lit("BOOL"))
        .when(kind == "number", F.lit("FLOAT64"))
        .when(kind.isin("string", "object", "array"), F.lit("STRING"))
    )


def escape_nested(text: Column) -> Column:
    """Put a backslash before every ``{ } " [ ] /`` of a nested value's JSON text."""
    return F.regexp_replace(text, r'([{}"\[\]/])', r"\\$1")


def member_as_string(member: Column) -> Column:
    """Value of a string column: decoded string, JSON text of scalars, escaped nested text."""
    kind = member["kind"]
    return F.when(kind.isin("object", "array"), escape_nested(member["text"])).otherwise(
        member["text"]
    )


def member_as_double(member: Column) -> Column:
    """Value of a double column: the number, rounded to the nearest double; else NULL."""
    return F.when(member["kind"] == "number", member["text"].try_cast("double"))
