"""The whole pipeline over made-up documents: odd rows, copies, repeated passages, clashing columns and an empty table."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from llm_data import DOC, doc_rows, prose
from salelift.llm.common import BATCH_BYTES, BATCH_SETTING


def run(spark, scratch, rows):
    frame = spark.createDataFrame(rows, DOC).selectExpr("*", "'mine' AS rate", "'mine' AS copies", "'mine' AS component_id", "'mine' AS row")
    frame.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(100, 130)], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return corpus_pipeline.run(spark, scratch)


def test_pipeline(spark, scratch):
    passage = prose(900, 70)
    rows = doc_rows() + [(100 + i, prose(1000 + i, 90), "en", "host", 1) for i in range(30)]
    rows += [(200, prose(1000, 90), "en", "host", 1), (300, f"{prose(7000, 80)} {passage}", "en", "host", 1),
             (301, f"{passage} {prose(7001, 80)}", "en", "other", 1), (302, f"{prose(7002, 20)} {passage}", "en", "other", 1)]
    result = run(spark, scratch, rows).collect()
    found = {r.doc_id: r.n_tokens for r in result}
    assert {100, 300, 301, *range(101, 130)} <= found.keys()
    assert not {1, 2, 3, 9, 200, 302} & found.keys()  # no text, too few words, a copy, and hardly more than a repeated passage
    assert found[301] < found[300]


def test_columns_of_documents_survive(spark, scratch):
    docs = spark.createDataFrame([(i, prose(i, 90), "en", "host", 1) for i in range(5)], DOC).selectExpr("*", "'mine' AS rate", "'mine' AS member", "'mine' AS copies")
    spark.createDataFrame([(0, 1, 0)], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, scratch)
        assert kept.schema.names == docs.schema.names
        assert {(r.rate, r.member, r.copies) for r in kept.collect()} == {("mine", "mine", "mine")}


def test_empty_table(spark, scratch):
    assert run(spark, scratch, []).count() == 0
    assert os.path.exists(f"{scratch}/documents.parquet")


def test_python_gets_texts_in_batches_of_bounded_size(spark, scratch, monkeypatch):
    spark.range(0, 4_000, 1, 1).select("id", F.repeat(F.lit("long "), 2_000).alias("text")).write.parquet(scratch + "/documents.parquet")

    def sizes(spark, docs, data_dir):
        measure = lambda batches: (pa.RecordBatch.from_pydict({"size": pa.array([b.nbytes], pa.int64())}) for b in batches)
        return docs.mapInArrow(measure, "size long")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("sizes", sizes)])
    found = [r.size for r in corpus_pipeline.run(spark, scratch).collect()]
    assert sum(found) > 40_000_000 and max(found) < 2 * BATCH_BYTES
    assert spark.conf.get(BATCH_SETTING, None) is None
