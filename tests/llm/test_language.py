import os

from pyspark.sql import functions as F

from postsift.llm import language

SCHEMA = "doc_id bigint, text string, lang string, score int, lang_pred string"


def test_known_words_then_character_sequences(spark):
    texts = spark.createDataFrame(
        [("en", "the window and the door thing"), ("de", "das Fenster und die Tür schön"), (None, "xyz"), ("fr", None)], "lang string, text string"
    )
    rows = [(1, "The DOOR!", None, 1, "x"), (2, "schöne Fensterbank", None, 1, "x"), (3, "something", "de", 1, "x")]
    rows += [(4, None, "en", 1, "x"), (5, "", "en", 1, "x"), (6, "12 ½ --", "en", 1, "x"), (None, "und " * 400_000, "en", 1, "x"), (7, "日本", "", 1, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r for r in language.identify(docs, language.fit(texts)).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4, 5, 6, None)] == ["en", "de", "en", "und", "und", "und", "de"]
    assert got[4].score == 0 and all(0 <= r.score <= 1 for r in got.values())


def test_nothing_to_learn_from_and_empty_table(spark):
    model = language.fit(spark.createDataFrame([], "lang string, text string"))
    docs = spark.createDataFrame([(1, "a text", "en", 1, "")], SCHEMA)
    assert [r.lang_pred for r in language.identify(docs, model).collect()] == ["und"]
    assert language.identify(docs.limit(0), model).collect() == []


def test_held_out_accuracy(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    judged = language.document_languages(spark, root).where("held_out").join(docs, "doc_id")
    right, n = judged.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert n > 200 and right > 0.97 * n
