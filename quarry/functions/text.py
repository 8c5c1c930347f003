"""Regex-based column functions that work on raw, unparsed line text."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.schemas import US_STATE_CODES


def first_quoted_value(value: Column, field: str, charset: str) -> Column:
    """First ``"field" : "<run of charset>"`` anywhere in the raw text, else NULL.

    The field name is matched exactly (case-sensitive) and escaped, white
    space may surround the colon, and the value must be a double-quoted run of
    one or more characters of ``charset`` (a regex character-class body).
    Nested keys and broken lines match too; an unfit value is skipped and a
    later match may win.
    """
    pattern = '"' + re.escape(field) + r'"\s*:\s*"([' + charset + r']+)"'
    return F.nullif(F.regexp_extract(value, pattern, 1), F.lit(""))


def extract_state(value: Column) -> Column:
    """State code of a raw business line: a run of ASCII letters, digits or ``_``."""
    return first_quoted_value(value, "state", r"\w")


def extract_id(value: Column, field: str) -> Column:
    """Id named by ``field`` in a raw line: a run of ASCII letters, digits, ``_`` or ``-``."""
    return first_quoted_value(value, field, r"\w\-")


def is_us_state(state: Column, codes: Iterable[str] = US_STATE_CODES) -> Column:
    """True when the upper-cased code is in the list; the input keeps its case."""
    return F.upper(state).isin(list(codes))


def state_route(state: Column, codes: Iterable[str] = US_STATE_CODES) -> Column:
    """``undetermined`` without a state, ``us`` for a listed code, else ``non_us``."""
    return (
        F.when(state.isNull(), F.lit("undetermined"))
        .when(is_us_state(state, codes), F.lit("us"))
        .otherwise(F.lit("non_us"))
    )


def id_list_entry(value: Column) -> Column:
    """Id held by one id-list line: one leading BOM and one trailing CR removed, nothing else."""
    return F.regexp_replace(F.regexp_replace(value, "^\ufeff", ""), "\r\\z", "")


def csv_cell(text: Column) -> Column:
    """RFC 4180 cell: quoted (inner quotes doubled) only when it holds , " CR or LF; NULL is empty."""
    cell = F.coalesce(text, F.lit(""))
    return F.when(
        cell.rlike('[,"\r\n]'), F.concat(F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"'))
    ).otherwise(cell)
