from pyspark.sql import functions as F

import corpus_pipeline
from postsift.llm import toxicity


def test_toxic_rows_leave_others_with_the_same_id_or_none(spark, monkeypatch):
    # The texts and their scores are made up for the test.
    def scores(docs, examples, id_col="doc_id", text_col="text"):
        return docs.select(id_col, F.when(F.col(text_col).contains("nasty"), 0.9).otherwise(0.1).alias("score"))

    monkeypatch.setattr(toxicity, "score_texts", scores)
    monkeypatch.setattr(toxicity, "labelled_examples", lambda *_: None)
    rows = [(None, "a nasty text"), (None, "a kind text"), (1, "nasty too"), (1, "kind too"), (2, None)]
    kept = corpus_pipeline.drop_toxic(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "")
    assert {tuple(r) for r in kept.collect()} == {rows[1], rows[3], rows[4]}
