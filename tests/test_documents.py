import json

import pytest
from pyspark.sql import functions as F

from lakeforge.operators.documents import build_silver, parse_raw_lines
from lakeforge.operators.gold import build_gold
from lakeforge.operators.quality import quarantine_violations

STATS = [("hp", 45), ("attack", 49), ("defense", 49), ("special-attack", 65),
         ("special-defense", 65), ("speed", 45)]


def doc(**changes):
    d = {"id": 1, "name": "leafy", "height": 7, "weight": 69,
         "stats": [{"base_stat": v, "effort": 0, "stat": {"name": k, "url": "u"}} for k, v in STATS],
         "types": [{"slot": 1, "type": {"name": "grass", "url": "u"}},
                   {"slot": 2, "type": {"name": "poison", "url": "u"}}],
         "moves": []}
    d.update(changes)
    return json.dumps(d)


def silver_of(spark, lines):
    raw = spark.createDataFrame([(f"r{i}", ln) for i, ln in enumerate(lines)], "row_id string, line string")
    return {r.row_id: r for r in build_silver(raw, keep=("row_id",)).collect()}


def test_complete_document(spark):
    r = silver_of(spark, [doc()])["r0"]
    assert (r.id, r.name, r.hp, r.special_attack, r.speed) == (1, "leafy", 45, 65, 45)
    assert (r.primary_type, r.secondary_type, r.height, r.weight) == ("grass", "poison", 7, 69)


def test_category_edges(spark):
    one = [{"slot": 1, "type": {"name": "fire"}}]
    three = one + [{"slot": 2, "type": {"name": "a"}}, {"slot": 3, "type": {"name": "b"}}]
    out = silver_of(spark, [doc(types=one), doc(types=three), doc(types=[]), doc(types=None)])
    assert (out["r0"].primary_type, out["r0"].secondary_type) == ("fire", None)
    assert (out["r1"].primary_type, out["r1"].secondary_type) == ("fire", "a")
    assert (out["r2"].primary_type, out["r2"].secondary_type) == (None, None)
    assert out["r3"].primary_type is None


def test_position_not_slot(spark):
    swapped = [{"slot": 2, "type": {"name": "second"}}, {"slot": 1, "type": {"name": "first"}}]
    r = silver_of(spark, [doc(types=swapped)])["r0"]
    assert r.primary_type == "second"


def test_stat_edges(spark):
    reordered = list(reversed(json.loads(doc())["stats"])) + [
        {"base_stat": 1, "stat": {"name": "accuracy"}}]
    twice = [{"base_stat": 10, "stat": {"name": "hp"}}] + json.loads(doc())["stats"][1:] + [
        {"base_stat": 99, "stat": {"name": "hp"}}]
    capital = [{"base_stat": 5, "stat": {"name": "HP"}}] + json.loads(doc())["stats"][1:]
    out = silver_of(spark, [doc(stats=reordered), doc(stats=twice), doc(stats=capital),
                            doc(stats=None)])
    assert out["r0"].hp == 45 and out["r0"].speed == 45
    assert out["r1"].hp == 10
    assert out["r2"].hp is None and out["r2"].attack == 49
    assert out["r3"].hp is None


def test_malformed_and_nulls(spark):
    out = silver_of(spark, [doc()[:40], doc(id=None, name=None), doc(weight=None)])
    assert all(v is None for v in out["r0"].asDict().values() if v != "r0")
    assert out["r1"].id is None and out["r1"].hp == 45
    assert out["r2"].weight is None


def test_id_overflow_fails(spark):
    raw = spark.createDataFrame([("r0", doc(id=3000000000))], "row_id string, line string")
    with pytest.raises(Exception, match="CAST_OVERFLOW"):
        build_silver(raw).collect()


def test_gold_keeps_rows_with_null_id_and_drops_incomplete(spark):
    lines = [doc(), doc(id=None, name=None), doc(weight=None), doc(types=[]), doc()[:30], doc()]
    raw = spark.createDataFrame([(f"r{i}", ln) for i, ln in enumerate(lines)], "row_id string, line string")
    gold = build_gold(build_silver(raw, keep=("row_id",)), keep=("row_id",))
    assert sorted(r.row_id for r in gold.collect()) == ["r0", "r1", "r5"]
    assert dict(gold.dtypes)["hp"] == "double"


def test_parse_flags_malformed(spark):
    raw = spark.createDataFrame([("a", doc()), ("b", doc()[:50]), ("c", "[1, 2]")],
                                "row_id string, line string")
    rows = {r.row_id: r for r in parse_raw_lines(raw).collect()}
    assert not rows["a"].malformed and rows["a"].stats[0].stat_name == "hp"
    assert rows["b"].malformed and rows["b"].id is None
    assert rows["c"].malformed


def test_quarantine_codes(spark):
    no_hp = json.loads(doc())["stats"][1:]
    raw = spark.createDataFrame([("a", doc()), ("b", doc(stats=no_hp, types=[])), ("c", "{oops"),
                                 ("d", doc(stats=None, types=None))], "row_id string, line string")
    got = {r.row_id: r.problems for r in quarantine_violations(raw).collect()}
    assert got == {"b": ["missing_hp", "no_types"], "c": ["malformed"]}


def test_infer_schema_paths_and_kinds(spark):
    from lakeforge.operators.quality import infer_raw_schema
    # Made-up documents: mixed kinds at one path, lists of objects and scalars.
    lines = ['{"a": 1, "b": [{"c": 1.5}, {"c": 2}], "d": [1, "x"], "e": null}',
             '{"a": 2.5, "b": [], "f": {"g": true}}', '{"a": NaN}', '{"a": "x"', None]
    raw = spark.createDataFrame([(ln,) for ln in lines], "line string")
    got = {r.path: (r.type, r.n_docs) for r in infer_raw_schema(raw).collect()}
    assert got == {"a": ("DOUBLE", 2), "b": ("ARRAY", 2), "b[].c": ("DOUBLE", 1),
                   "d": ("ARRAY", 1), "d[]": ("STRING", 1), "f": ("STRUCT", 1),
                   "f.g": ("BOOLEAN", 1)}
