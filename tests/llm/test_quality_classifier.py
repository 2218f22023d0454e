"""Quality classifier: accuracy on held-out documents, whole texts, odd rows."""

import numpy as np
import pyarrow as pa

from fieldpay.llm import quality_classifier
from tests.llm.samples import DOCUMENTS, ODD_TEXTS, documents, prose, write_tables


def test_held_out_accuracy_on_stored_tables(spark, sf_small):
    rows = quality_classifier.quality_scores(spark, sf_small).join(spark.read.parquet(f"{sf_small}/labels.parquet"), "doc_id").filter("held_out").collect()
    assert len(rows) > 50 and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.predicted == r.quality for r in rows) / len(rows) > 0.95


def test_odd_rows_and_columns(spark, tmp_path):
    texts = ODD_TEXTS + [prose(i, 80) for i in range(40)] + [" ".join(w + "%%" for w in prose(i, 80).split()) for i in range(40)]
    docs = documents(spark, texts).withColumnRenamed("extra", "score")
    labels = spark.createDataFrame([(i, int(i <= len(ODD_TEXTS) + 40), 0) for i in range(1, len(texts) + 1)] + [(None, 1, 0), (3, None, 0)], "doc_id long, quality int, toxic int")
    folder = write_tables(spark, str(tmp_path), documents=docs, labels=labels)
    assert quality_classifier.quality_scores(spark, folder).count() == len(texts)
    kept = quality_classifier.keep_good(docs, quality_classifier.fit(docs, labels))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} >= set(range(len(ODD_TEXTS) + 1, len(ODD_TEXTS) + 41))


def test_scores_do_not_depend_on_neighbours():
    model = quality_classifier.Model(np.random.default_rng(1).normal(size=1 << quality_classifier.BUCKET_BITS).astype(np.float32), 0.1)
    texts = ODD_TEXTS + [prose(i, 50) for i in range(9)]
    together = model.scores(pa.array(texts, pa.string()))
    alone = [model.scores(pa.array([t], pa.string()))[0] for t in texts]
    assert np.allclose(together, alone)


def test_without_labels_and_rows(spark):
    docs = documents(spark, ["a b"])
    model = quality_classifier.fit(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert quality_classifier.with_scores(docs, model).first().score == 0.5
    assert quality_classifier.with_scores(spark.createDataFrame([], DOCUMENTS), model).count() == 0
