import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from lakeforge.operators import crawl_diff
from lakeforge.sources.tables import current_version, publish, read_published


def test_failed_write_keeps_previous_version(spark, tmp_path):
    path = str(tmp_path / "table")
    first = publish(spark.range(3), path)
    assert sorted(r.id for r in read_published(spark, path).collect()) == [0, 1, 2]
    bad = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("boom")))
                                .otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        publish(bad, path)
    assert current_version(spark, path) == first
    assert read_published(spark, path).count() == 3
    publish(spark.range(7), path)
    assert read_published(spark, path).count() == 7


def doc(i, name, hp=10, ptype="ember"):
    stats = [{"base_stat": hp, "stat": {"name": k}} for k in
             ("hp", "attack", "defense", "special-attack", "special-defense", "speed")]
    return json.dumps({"id": i, "name": name, "height": 1, "weight": 2, "stats": stats,
                       "types": [{"slot": 1, "type": {"name": ptype}}]})


def test_upsert_changes_and_one_sided(spark):
    t = datetime(2026, 6, 1)
    # Made-up landed lines and crawl responses.
    raw = spark.createDataFrame([
        ("a1", doc(1, "one")), ("a2", doc(1, "one-newer-line", hp=11)), ("b", doc(2, "two")),
        ("c", doc(3, "three")), ("d", json.dumps({"id": None, "name": "x"})), ("e", "{bad")],
        "row_id string, line string")
    responses = spark.createDataFrame([
        ("u1", t, 200, doc(1, "one-newer-line", hp=12)),
        ("u2", t, 200, doc(2, "two")), ("u2", t - timedelta(1), 200, doc(2, "stale")),
        ("u4", t, 200, doc(4, "four")), ("u5", t, 500, None), ("u5", t - timedelta(1), 200, doc(5, "five"))],
        "url string, fetched_at timestamp, status int, body string")
    old, new = crawl_diff.old_side(raw), crawl_diff.new_side(responses)
    merged = {r.id: r for r in crawl_diff.upsert(old, new).collect()}
    assert sorted(merged) == [1, 2, 3, 4]
    assert merged[1].source == "new" and merged[1].hp == 12
    assert merged[3].source == "old" and merged[2].name == "two"
    changed = {r.id: r.changed for r in crawl_diff.changes(old, new).collect()}
    assert changed == {1: ["attack", "defense", "hp", "special_attack", "special_defense", "speed"]}
    sides = {r.id: r.side for r in crawl_diff.one_sided(old, new).collect()}
    assert sides == {3: "old_only", 4: "new_only"}
