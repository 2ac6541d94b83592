"""The pipeline's stages on a small corpus: each keeps the columns of documents and acts on what came before."""

import corpus_pipeline
from flowlens.llm.tables import read
from tests.conftest import data_dir


def test_stages_keep_columns_and_take_effect(spark, tmp_path):
    root = data_dir("sf0.001")
    docs = read(spark, root, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        path = str(tmp_path / name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
        counts.append(docs.count())
        if name != "token encoding":
            assert docs.columns == columns
    assert counts[0] > counts[1] > counts[2] == counts[3] and counts[4] == counts[5]
    assert docs.where("n_tokens != size(ids)").count() == 0
