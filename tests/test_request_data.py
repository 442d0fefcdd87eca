"""Request queries on the shipped tables against plain-Python computations."""

import json
import math
import os
import re
from collections import defaultdict

import pandas as pd
import pytest

from lakeforge.plans import request_jobs

FIELDS = ["hp", "attack", "defense", "special_attack", "special_defense", "speed", "height",
          "weight"]
NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def reference_check(body):
    """(errors, kinds, values) for one body, written independently of the library."""
    try:
        doc = json.loads(body) if body is not None else None
    except ValueError:
        doc = None
    if not isinstance(doc, dict):
        return ["body"], [("body", "unparsable")], [None] * len(FIELDS)
    errors, kinds, values = [], [], []
    for f in FIELDS:
        kind, value = None, None
        if f not in doc:
            kind = "missing"
        elif doc[f] is None:
            kind = "null"
        elif isinstance(doc[f], bool) or isinstance(doc[f], (list, dict)):
            kind = "non_numeric"
        elif isinstance(doc[f], (int, float)):
            value = float(doc[f])
        else:
            text = doc[f].strip(" ")
            if NUMBER.fullmatch(text):
                value = float(text)
            elif text.strip('"').lower().lstrip("+-") in ("nan", "inf", "infinity"):
                kind = "not_finite"
            else:
                kind = "non_numeric"
        if value is not None and not math.isfinite(value):
            kind, value = "not_finite", None
        if kind:
            errors.append(f)
            kinds.append((f, kind))
        values.append(value)
    return errors, kinds, values


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


def test_validation_matches_reference(spark, folder):
    raw = pd.read_parquet(os.path.join(folder, "score_requests.parquet"))
    got = request_jobs.validate_requests(spark, folder).toPandas()
    assert len(got) == len(raw)
    want = defaultdict(list)
    for rid, body in zip(raw.request_id, raw.body):
        errors, _, values = reference_check(body)
        want[rid].append((tuple(errors), tuple(None if v is None else round(v, 6) for v in values)))
    have = defaultdict(list)
    for _, r in got.iterrows():
        vals = tuple(None if pd.isna(r[f]) else round(float(r[f]), 6) for f in FIELDS)
        have[r.request_id].append((tuple(r.errors), vals))
        assert r.valid == (len(r.errors) == 0)
    assert {k: sorted(v, key=repr) for k, v in have.items()} == \
        {k: sorted(v, key=repr) for k, v in want.items()}


def test_error_summary_matches_reference(spark, folder):
    raw = pd.read_parquet(os.path.join(folder, "score_requests.parquet"))
    want = defaultdict(int)
    for body in raw.body:
        for f, k in reference_check(body)[1]:
            want[(f, k)] += 1
    got = {(r.field, r.kind): r.n_rows
           for r in request_jobs.request_error_summary(spark, folder).collect()}
    assert got == dict(want)


def test_latency_percentile_rank_bound(spark, folder):
    raw = pd.read_parquet(os.path.join(folder, "score_requests.parquet"))
    lat = ((raw.received_at - raw.sent_at).dt.total_seconds() * 1000).groupby(raw.client_id)
    got = {r.client_id: r for r in request_jobs.latency_percentiles_by_client(spark, folder).collect()}
    for client, series in lat:
        values = sorted(series.round(3))
        n = len(values)
        row = got[client]
        assert row.n_rows == n
        for q, v in ((0.5, row.p50_ms), (0.95, row.p95_ms), (0.99, row.p99_ms)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-6]
            assert ranks and min(abs(r - target) for r in ranks) <= math.ceil(0.01 * n)
        assert row.p50_ms <= row.p95_ms <= row.p99_ms


def test_approx_distinct_error_bound(spark, folder):
    raw = pd.read_parquet(os.path.join(folder, "score_requests.parquet"))
    raw["day"] = raw.received_at.dt.tz_convert("UTC").dt.date
    raw["key"] = raw.client_id.str.strip().str.lower()
    exact = raw.groupby(["day", "key"]).request_id.nunique()
    rows = raw.groupby(["day", "key"]).size()
    got = request_jobs.approx_daily_distinct_requests(spark, folder).collect()
    errors = []
    for r in got:
        true = exact[(r.day, r.client_key)]
        assert r.n_rows == rows[(r.day, r.client_key)]
        assert r.approx_requests <= r.n_rows
        errors.append(abs(r.approx_requests - true) / true)
    assert len(got) == len(exact)
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
