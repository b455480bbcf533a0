"""Strict page bodies: what counts as a page, and values exactly as written."""

from __future__ import annotations

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st

from carerisk.sources.page_bodies import count_page_records, page_records, parse_page_records

# Bodies made up for the test.
PAGES = {
    "[]": [], " \r\n[ ]\t": [], '{"results": []}': [], '{"count": 0, "results" : [ {} ] , "more": {"a": [1, 2]}}': [{}],
    '[{"a":"1","b":null}]': [{"a": "1", "b": None}],
    '[{"n":1.10,"e":1e3,"m":-0,"big":123456789012345678901234567890.0,"t":true}]':
        [{"n": "1.10", "e": "1e3", "m": "-0", "big": "123456789012345678901234567890.0", "t": "true"}],
    '[{"deep":{"x": [1.0, "y" ]} , "list":[ ]}]': [{"deep": '{"x": [1.0, "y" ]}', "list": "[ ]"}],
    r'[{"é\n":"\"q\" \\ 😀"}]': [{"é\n": '"q" \\ 😀'}],
    r'[{"half":"\ud83d"}]': [{"half": "?"}],
    '[{"a":"1","a":"2"}]': [{"a": "2"}],
    '{"results":null,"results":[{"a":" N/A "}]}': [{"a": " N/A "}],
}
NOT_PAGES = [None, "", " ", "null", "1", '"text"', "{}", '{"results": null}', '{"results": {"a": "1"}}', '{"message": "not found"}',
             '[{"a":1}] junk]', '[{"a":1}]]', '[{"a":1}', '[{"a":', '[{"a":1},]', '[{"a":1,}]', "[{'a':1}]", '[{"a":NaN}]', '[{"a":-Infinity}]',
             '[{"a":01}]', '[{"a":1.}]', '[{a:1}]', '[{"a" 1}]', '[{"a":"line\nbreak"}]', "[1]", '[{"a":"1"}, null]', "[" * 100_000,
             '{"results":[{"a":1}]} {"results":[]}', '{"results":[],"x":NaN}', "﻿[]", '[{"a":"\\x"}]']


def test_pages():
    assert {b: page_records(b) for b in PAGES} == PAGES


@pytest.mark.parametrize("body", NOT_PAGES, ids=range(len(NOT_PAGES)))
def test_not_pages(body):
    assert page_records(body) is None


@given(st.lists(st.dictionaries(st.text(st.characters(exclude_categories=["Cs"])), st.none() | st.text(st.characters(exclude_categories=["Cs"]))
                                | st.integers() | st.lists(st.booleans()))), st.sampled_from([None, 1]), st.booleans())
def test_round_trip(records, indent, escaped):
    want = [{k: v if v is None or isinstance(v, str) else v for k, v in r.items()} for r in records]
    for body in (records, {"count": len(records), "results": records}):
        got = page_records(json.dumps(body, indent=indent, ensure_ascii=escaped))
        assert [{k: v if want[i][k] is None or isinstance(want[i][k], str) else json.loads(v) for k, v in r.items()}
                for i, r in enumerate(got)] == want


def test_columns(spark):
    bodies = [*PAGES, *NOT_PAGES]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string").repartition(3)
    got = {r.i: (r.records, r.n) for r in df.select("i", parse_page_records(df.body).alias("records"), count_page_records(df.body).alias("n")).collect()}
    for i, body in enumerate(bodies):
        want = PAGES.get(body)
        assert got[i] == (want, None if want is None else len(want))
