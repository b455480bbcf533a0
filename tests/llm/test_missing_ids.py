"""Operators that judge each text alone keep every id as it is."""

from __future__ import annotations

from carerisk.llm import license_scan, quality_rules


def test_missing_and_negative_ids(spark):
    docs = spark.createDataFrame([(None, "under the mit license"), (-1, "under the mit license"), (-1, None)], "doc_id long, text string")
    for judged in (quality_rules.quality_verdicts(docs), license_scan.scan_licenses(docs)):
        assert sorted((r.doc_id for r in judged.collect()), key=str) == [-1, -1, None]
