"""Strict parsing of page bodies that keeps every value as it was written.

Spark's JSON functions accept text after the end of a value and rewrite numbers (``1.10``
becomes ``1.1``).  A captured page counts only when its whole body is valid JSON, and what a
record holds must reach the snapshots unchanged, so bodies are parsed here, in Arrow batches.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from json.decoder import scanstring
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType, MapType, StringType

RECORDS_TYPE = ArrayType(MapType(StringType(), StringType()))

_SPACE = re.compile(r"[ \t\r\n]*")
_PAGE = pa.list_(pa.map_(pa.string(), pa.string()))


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


# Finds where a value ends.  Python's decoder would also take NaN and Infinity.
_DECODER = json.JSONDecoder(parse_constant=_refuse, parse_int=str, parse_float=str)


def _skip(text: str, at: int) -> int:
    return _SPACE.match(text, at).end()


def _expect(text: str, at: int, marks: str) -> str:
    """The character at a place, which must be one of ``marks``."""
    mark = text[at: at + 1]
    if not mark or mark not in marks:
        raise ValueError(f"one of {marks} expected at {at}")
    return mark


def _string(text: str, at: int) -> tuple[str, int]:
    """The string at a place and where it ends; half a surrogate pair becomes a question mark."""
    _expect(text, at, '"')
    value, end = scanstring(text, at + 1, True)
    return value if value.isascii() else value.encode("utf-8", "replace").decode("utf-8"), end


def _object(text: str, at: int, read: Callable[[str, str, int], tuple[Any, int]]) -> tuple[dict[str, Any], int]:
    """The object at a place and where it ends; ``read`` takes each key, the text and where the value begins."""
    _expect(text, at, "{")
    found: dict[str, Any] = {}
    at = _skip(text, at + 1)
    if text[at: at + 1] == "}":
        return found, at + 1
    while True:
        key, at = _string(text, at)
        at = _skip(text, at)
        _expect(text, at, ":")
        found[key], at = read(key, text, _skip(text, at + 1))
        at = _skip(text, at)
        if _expect(text, at, ",}") == "}":
            return found, at + 1
        at = _skip(text, at + 1)


def _value(key: str, text: str, at: int) -> tuple[str | None, int]:
    """A record's value: strings without their quotes, null as None, anything else as it stands."""
    if text[at: at + 1] == '"':
        return _string(text, at)
    value, end = _DECODER.raw_decode(text, at)
    return (None if value is None else text[at:end]), end


def _records(text: str, at: int) -> tuple[list[dict[str, str | None]], int]:
    """The array of records at a place and where it ends."""
    found: list[dict[str, str | None]] = []
    at = _skip(text, at + 1)
    if text[at: at + 1] == "]":
        return found, at + 1
    while True:
        record, at = _object(text, at, _value)
        found.append(record)
        at = _skip(text, at)
        if _expect(text, at, ",]") == "]":
            return found, at + 1
        at = _skip(text, at + 1)


def _member(key: str, text: str, at: int) -> tuple[list[dict[str, str | None]] | None, int]:
    """The records in an envelope's ``results``; other members must only be valid."""
    if key == "results" and text[at: at + 1] == "[":
        return _records(text, at)
    return None, _DECODER.raw_decode(text, at)[1]


def page_records(body: str | None) -> list[dict[str, str | None]] | None:
    """The records of a page body, or None when the body is not a page.

    A page is one valid JSON text: an array of objects, or an object whose ``results`` is one.
    Of a repeated key the last value counts.
    """
    if body is None:
        return None
    try:
        at = _skip(body, 0)
        if _expect(body, at, "[{") == "[":
            found, at = _records(body, at)
        else:
            members, at = _object(body, at, _member)
            found = members.get("results")
        return found if _skip(body, at) == len(body) else None
    except (ValueError, RecursionError):
        return None


@arrow_udf(RECORDS_TYPE)
def _parsed(bodies: pa.Array) -> pa.Array:
    pages = (page_records(b) for b in bodies.to_pylist())
    return pa.array([None if p is None else [list(r.items()) for r in p] for p in pages], _PAGE)


@arrow_udf(IntegerType())
def _counted(bodies: pa.Array) -> pa.Array:
    pages = (page_records(b) for b in bodies.to_pylist())
    return pa.array([None if p is None else len(p) for p in pages], pa.int32())


def parse_page_records(body: Column) -> Column:
    """The records of a page body, or NULL when the body is not a valid page.

    String values are kept as they are, JSON null stays NULL, and any other value becomes
    its JSON text, exactly as written.
    """
    return _parsed(body)


def count_page_records(body: Column) -> Column:
    """How many records a page body holds, or NULL when it is not a valid page."""
    return _counted(body)
