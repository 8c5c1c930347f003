"""Plain-Python versions of the line rules, used only to check the Spark jobs.

They work one line at a time with the standard library and share no code
with the library, so agreement between the two is evidence for both.
"""

from __future__ import annotations

import json
import re

US = set(
    "AK AL AR AZ CA CO CT DC DE FL GA GU HI IA ID IL IN KS KY LA MA MD ME MH MI MN MO MS "
    "MT NC ND NE NH NJ NM NV NY OH OK OR PA PR PW RI SC SD TN TX UT VA VI VT WA WI WV WY".split()
)

_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*"|[ \t\n\r]+|[^" \t\n\r]+', re.S)


def _reject_constant(name):
    raise ValueError(name)


def parse(text):
    """Decoded object as a list of (key, value) pairs, or None when not one strict JSON object."""
    try:
        doc = json.loads(
            text,
            object_pairs_hook=lambda pairs: ("obj", pairs),
            parse_constant=_reject_constant,
            parse_float=lambda s: ("num", s),
            parse_int=lambda s: ("num", s),
        )
    except (ValueError, RecursionError):
        return None
    if not (isinstance(doc, tuple) and doc[0] == "obj"):
        return None
    return doc[1]


def compact(text):
    """Text without white space outside strings."""
    return "".join(t for t in _TOKEN.findall(text) if not t[0] in " \t\n\r")


def raw_members(text):
    """Top-level (key, raw compact value text) pairs of a valid object line."""
    c = compact(text)
    out, i, depth, start, key = [], 1, 0, None, None
    n = len(c)
    while i < n - 1:
        ch = c[i]
        if ch == '"':
            j = i + 1
            while c[j] != '"':
                j += 2 if c[j] == "\\" else 1
            s = c[i : j + 1]
            if depth == 0 and key is None and start is None:
                key = json.loads(s)
                i = j + 2  # skip the colon
                start = i
                continue
            i = j + 1
            continue
        if ch in "{[":
            depth += 1
        elif ch in "}]":
            depth -= 1
        elif ch == "," and depth == 0:
            out.append((key, c[start:i]))
            key, start = None, None
        i += 1
    if key is not None:
        out.append((key, c[start : n - 1]))
    return out


def kind_of(value):
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, str):
        return "string"
    if isinstance(value, tuple):
        return "number" if value[0] == "num" else "object"
    return "array"


def members(text):
    """(key, kind, text) per top-level member, repeats kept; None when invalid."""
    pairs = parse(text)
    if pairs is None:
        return None
    raws = raw_members(text)
    assert [k for k, _ in raws] == [k for k, _ in pairs], (text, raws, pairs)
    out = []
    for (key, value), (_, raw) in zip(pairs, raws):
        kind = kind_of(value)
        if kind == "null":
            t = None
        elif kind == "string":
            t = value
        elif kind in ("number", "boolean"):
            t = raw
        else:
            t = raw
        out.append((key, kind, t))
    return out


def last(ms, key):
    found = [m for m in ms if m[0] == key]
    return found[-1] if found else None


def escape_nested(text):
    return re.sub(r'([{}"\[\]/])', r"\\\1", text)


def as_string(m):
    if m is None or m[1] == "null":
        return None
    if m[1] in ("object", "array"):
        return escape_nested(m[2])
    return m[2]


def as_double(m):
    if m is None or m[1] != "number":
        return None
    return float(m[2])


def typed_row(ms, columns):
    """columns: list of (name, 'd' or 's')."""
    return tuple(as_double(last(ms, n)) if t == "d" else as_string(last(ms, n)) for n, t in columns)


def breaches(ms, columns, required, unknown_only=False):
    names = [n for n, _ in columns]
    out = []
    if not unknown_only:
        for n, t in columns:
            m = last(ms, n)
            kind = None if m is None else m[1]
            if n in required and kind in (None, "null"):
                out.append((n, "missing"))
            elif t == "d" and kind not in (None, "null", "number"):
                out.append((n, "wrong_type"))
            elif t == "s" and kind in ("number", "boolean"):
                out.append((n, "wrong_type"))
    seen = []
    for k, _, _ in ms:
        if k not in seen:
            seen.append(k)
    for k in seen:
        if k not in names and last(ms, k)[1] != "null":
            out.append((k, "unknown"))
    return out


def first_match(text, field, charset):
    m = re.search('"' + re.escape(field) + r'"\s*:\s*"([' + charset + r']+)"', text, re.A)
    return m.group(1) if m else None


def state_of(text):
    return first_match(text, "state", r"A-Za-z0-9_")


def id_of(text, field):
    return first_match(text, field, r"A-Za-z0-9_\-")


def business_route(text, columns, required, unknown_only=False):
    state = state_of(text)
    if state is None:
        return "undetermined"
    if state.upper() not in US:
        return "non_us"
    ms = members(text)
    if ms is None:
        return "invalid"
    if breaches(ms, columns, required, unknown_only):
        return "schema_violation"
    return "accepted"


def id_route(text, field, wanted, columns, required):
    i = id_of(text, field)
    if i is None:
        return "missing_key"
    if i not in wanted:
        return "not_wanted"
    ms = members(text)
    if ms is None:
        return "invalid"
    if breaches(ms, columns, required):
        return "schema_violation"
    return "accepted"


def id_entry(value):
    if value.startswith("\ufeff"):
        value = value[1:]
    if value.endswith("\r"):
        value = value[:-1]
    return value


def csv_cell(text):
    cell = "" if text is None else text
    if re.search('[,"\r\n]', cell):
        return '"' + cell.replace('"', '""') + '"'
    return cell
