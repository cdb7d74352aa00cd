"""Tests for secret scanning and its findings report. All credentials in this file are fake."""

import re
from dataclasses import replace
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array_join, concat_ws, transform

from fieldtally.llm import plans
from tests.llm.corpus import make_df
from tests.support import rows

HEX_DIGITS = "0123456789abcdef"
HISTORY_SCHEMA = "path string, commit int, text string"


def collect_secret_spans(scanned_df, *key_cols):
    spans = transform(
        "findings",
        lambda finding: concat_ws(":", finding.kind, finding.start, finding.end),
    )
    return rows(scanned_df.select(*key_cols, array_join(spans, ",")))


def test_assignment_is_detected_by_value_and_span_starts_at_name(spark, tmp_path):
    docs = [
        (1, f"🦉 Secret = '{HEX_DIGITS}'"),
        (2, "password = elevenchars"),
        (3, None),
    ]
    make_df(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    report = plans.secret_findings(spark, str(tmp_path))
    assert rows(report, "doc_id", "n_assign", "spans", "base_sha256") == [
        (doc_id, count, spans, sha256(spans.encode()).hexdigest())
        for doc_id, count, spans in [
            (1, 1, "assign:2:28,hex:12:28"),
            (2, 0, ""),
            (3, 0, ""),
        ]
    ]
