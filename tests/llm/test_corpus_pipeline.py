"""The pipeline's stages on a folder of test tables."""

import corpus_pipeline
import pytest

from lakeforge.sources.tables import read_source


def test_columns_named_like_those_of_the_operators_stay_as_they_are(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = read_source(spark, folder, "documents")
    own = ["n_removed", "n_words", "n_hit", "items", "_hash", "_score", "_found", "_repeat"]
    docs = docs.selectExpr("*", *(f"concat('{name} ', doc_id) AS {name}" for name in own))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.schema.names == docs.schema.names
        kept = found.selectExpr("count(*)", *(f"count_if({name} = concat('{name} ', doc_id))" for name in own)).first()
        assert kept[0] > 0 and len(set(kept)) == 1


@pytest.mark.parametrize("table_folder", ["sf0.001", "odd"])
def test_stages_keep_columns_and_pack_all_that_is_left(spark, data_root, tmp_path, table_folder):
    folder = f"{data_root}/{table_folder}"
    docs = read_source(spark, folder, "documents")
    labels = read_source(spark, folder, "labels")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{number}")
        found = spark.read.parquet(f"{tmp_path}/{number}")
        if number == 0:
            good = docs.join(labels.where("quality = 1"), "doc_id").select("doc_id").distinct()
            assert good.join(found, "doc_id", "left_anti").count() <= 0.02 * good.count()
        if number < len(corpus_pipeline.STAGES) - 1:
            assert found.schema.names == docs.schema.names
            assert 0 < found.count() <= docs.count()
            docs = found
    assert found.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
