"""The corpus pipeline: what each stage leaves out and what it keeps."""

import corpus_pipeline
from tests.llm.samples import documents, prose, write_tables


def test_decisions_of_all_stages_take_effect(spark, tmp_path):
    clean = [prose(i, 100) for i in range(220)]
    near = clean[0].rsplit(" ", 1)[0] + " changed"
    leak = clean[1] + " " + prose(5000, 30)
    junk = " ".join(w + "$$$" for w in clean[2].split())
    docs = documents(spark, clean + [near, leak, junk, "too short", None]).drop("extra")
    labels = spark.createDataFrame([(i, int(i <= 220), 0) for i in range(1, 226)], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([(1, prose(5000, 30))], "item_id long, text string")
    folder = write_tables(spark, str(tmp_path), documents=docs, labels=labels, benchmark=benchmark)
    rows, left = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, folder)
        assert rows.columns == docs.columns
        left.append({r.doc_id for r in rows.collect()})
    assert left[0] == set(range(1, 223)) and left[1] <= left[0] and left[-1] == set(range(1, 221)) & left[1] and len(left[-1]) > 215
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == left[-1]
