"""Physical-plan properties of the flattening jobs."""

import json

from lakeforge.operators.documents import build_silver
from lakeforge.operators.gold import build_gold


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_and_gold_need_no_shuffle_and_no_python(spark, tmp_path):
    # Made-up landed lines, written as Parquet so the plan starts from a file scan.
    doc = json.dumps({"id": 1, "name": "x", "height": 1, "weight": 2,
                      "stats": [{"base_stat": 3, "stat": {"name": "hp"}}],
                      "types": [{"slot": 1, "type": {"name": "ember"}}]})
    path = str(tmp_path / "raw")
    spark.createDataFrame([("a", doc), ("b", "{bad")], "row_id string, line string") \
        .write.parquet(path)
    raw = spark.read.parquet(path)
    for df in (build_silver(raw.select("line")),
               build_gold(build_silver(raw, keep=("row_id",)), keep=("row_id",))):
        plan = plan_of(df)
        for operator in ("Exchange", "ArrowEvalPython", "BatchEvalPython", "MapInPandas"):
            assert operator not in plan
        assert plan.count("from_json") == 1
    scan = plan_of(build_silver(raw.select("line")))
    assert "ReadSchema: struct<line:string>" in scan
