import json
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from lakeforge.operators import requests as rq

SAMPLE = {"hp": 71, "attack": 18, "defense": 64, "special_attack": 27, "special_defense": 33,
          "speed": 12, "height": 9, "weight": 145}


def body(**changes):
    d = dict(SAMPLE)
    for k, v in changes.items():
        if v == "__drop__":
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


def test_validation_kinds(spark):
    # Request bodies made up for the test, each changing the sample request.
    bodies = [body(), body(hp="71"), body(hp=" 12 "), body(hp=-1), body(hp="__drop__"),
              body(hp=None), body(hp="abc"), body(hp=[1]), body(hp="NaN"), body(hp=True),
              '{"hp": 1', None, json.dumps({"weight": 145, **{k: v for k, v in SAMPLE.items()}, "trace": "x" * 50})]
    df = spark.createDataFrame([(i, datetime(2026, 1, 1), b) for i, b in enumerate(bodies)],
                               "request_id bigint, received_at timestamp, body string")
    got = {r.request_id: r for r in rq.validate(df).collect()}
    assert got[0].valid and got[0].hp == 71.0 and got[0].errors == []
    assert got[1].valid and got[1].hp == 71.0
    assert got[2].valid and got[2].hp == 12.0
    assert got[3].valid and got[3].hp == -1.0
    kinds = {i: [(p.field, p.kind) for p in got[i].problems] for i in got}
    assert kinds[4] == [("hp", "missing")]
    assert kinds[5] == [("hp", "null")]
    assert kinds[6] == [("hp", "non_numeric")] and got[6].hp is None
    assert kinds[7] == [("hp", "non_numeric")]
    assert kinds[8] == [("hp", "not_finite")]
    assert kinds[9] == [("hp", "non_numeric")]
    assert got[10].errors == ["body"] and got[10].hp is None
    assert got[11].errors == ["body"]
    assert got[12].valid


def test_prefix_max_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    n = 400
    recv = rng.integers(0, 60, n)  # many ties in the order key
    sent = rng.integers(0, 1000, n)
    df = spark.createDataFrame([(int(a), int(b)) for a, b in zip(recv, sent)], "recv long, sent long")
    got = sorted((r.recv, r.sent, r.prefix_max) for r in
                 rq.exclusive_prefix_max(df, "recv", "sent", n_ranges=5).collect())
    want = sorted((int(a), int(b), int(max([s for r, s in zip(recv, sent) if r < a], default=-1)))
                  for a, b in zip(recv, sent))
    assert [(a, b, c if c is not None else -1) for a, b, c in got] == want


def test_first_arrival_tie_rules(spark):
    t = datetime(2026, 5, 1)
    rows = [(1, "c2", t, t + timedelta(hours=1), "b"), (1, "c1", t, t + timedelta(hours=1), None),
            (1, "c0", t, t + timedelta(hours=2), "a"), (2, "x", t, t, "z"), (2, "x", t, t, "z")]
    df = spark.createDataFrame(rows, "request_id bigint, client_id string, sent_at timestamp, "
                                     "received_at timestamp, body string")
    got = {r.request_id: r for r in rq.first_arrivals(df).collect()}
    assert got[1].client_id == "c1" and got[1].body is None
    assert got[2].body == "z"
    assert rq.first_arrivals(df).count() == 2
