"""The schema report of Parquet tables."""

from lakeforge.operators.quality import table_schema
from lakeforge.plans.reports import table_schema_report
from lakeforge.sources.tables import read_merged


def report(df):
    return {r["path"]: (r["type"], r["n_rows"]) for r in table_schema(df).collect()}


def test_files_with_different_columns_give_one_report(spark, tmp_path):
    spark.createDataFrame([(1, "x"), (2, None)], "id long, name string").write.parquet(f"{tmp_path}/a")
    spark.createDataFrame([(3, 0.5)], "id long, weight double").write.parquet(f"{tmp_path}/b")
    assert report(read_merged(spark, f"{tmp_path}/a", f"{tmp_path}/b")) == {
        "id": ("BIGINT", 3), "name": ("STRING", 1), "weight": ("DOUBLE", 1)}


def test_nested_fields_count_rows_not_elements(spark):
    rows = spark.createDataFrame(
        [([(1, None), (2, ["p", None])], (None,)), ([(None, [None])], None), ([], (True,)), (None, None)],
        "items array<struct<n int, tags array<string>>>, `a.b` struct<flag boolean>")
    assert report(rows) == {
        "items": ("ARRAY", 3), "items[].n": ("INT", 1), "items[].tags": ("ARRAY", 2), "items[].tags[]": ("STRING", 1),
        "a.b": ("STRUCT", 2), "a.b.flag": ("BOOLEAN", 1)}
    assert set(report(rows.limit(0)).values()) == {(kind, 0) for kind in ("ARRAY", "INT", "STRING", "STRUCT", "BOOLEAN")}


def test_the_report_covers_the_landed_tables_and_both_layers(spark, data_root):
    found = {(r["table"], r["path"]): r for r in table_schema_report(spark, f"{data_root}/sf0.001").collect()}
    n_lines = spark.read.parquet(f"{data_root}/sf0.001/raw_lines.parquet").count()
    assert found["raw_lines", "line"]["n_rows"] == n_lines
    assert found["gold", "hp"]["type"] == "DOUBLE" and found["gold", "hp"]["n_rows"] <= found["silver", "hp"]["n_rows"] <= n_lines
