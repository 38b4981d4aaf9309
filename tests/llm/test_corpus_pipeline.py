"""Tests of the corpus stages on small documents made up here."""

import numpy as np

import corpus_pipeline
from kassa.llm import packing, queries
from kassa.llm.tokens import encoder

DOCS = "doc_id long, text string, lang string"


def test_filters_without_labels_reject_nothing(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"some words {i}", None) for i in range(20)], DOCS)
    labels = [[], [(1000 + i, 1, i % 2) for i in range(10)], [(i, 1, 1) for i in range(10)]]
    for n, rows in enumerate(labels):
        folder = tmp_path / str(n)
        spark.createDataFrame(rows, "doc_id long, quality int, toxic int").write.parquet(str(folder / "labels.parquet"))
        docs.write.parquet(str(folder / "documents.parquet"))
        assert corpus_pipeline.drop_toxic(spark, docs, str(folder)).count() == 20
        assert queries.toxic_documents(spark, str(folder)).where("not toxic").count() == 20
    assert corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path)).count() == 20


def test_training_sequences_can_be_built_from_the_last_stage(spark, tmp_path):
    texts = [f"some words {i}" for i in range(20)]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS)
    _, last_stage = corpus_pipeline.STAGES[-1]
    built = packing.sequences(last_stage(spark, docs, str(tmp_path))).collect()
    ids = [i for r in built for i in np.frombuffer(r["ids"], "<u4").tolist()]
    expected = [i for t in texts for i in [*encoder(None).encode_ordinary(t), packing.END_OF_DOCUMENT]]
    assert sorted(ids) == sorted(expected)
