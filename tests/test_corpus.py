"""Class extracts, the shrink job and the quoted CSV dialect."""

import json
import os

import pytest

from postsift import schemas
from postsift.plans import corpus
from postsift.sources.csv import read_corpus_csv, write_quoted_csv
from tests.helpers import assert_same, spark_rows


def flagged_rows(spark):
    """The edge rows of the flagged release: language, flag, month and text variants."""
    rows = [
        ("tr", "false", "2020-01-05 10:00", "merhaba"),
        ("tr", "false", "2020-01-31 23:59", 'dedi "evet", sonra\ngitti'),
        ("tr", "false", "2020-02-01 00:00", "şubat"),
        ("tr", "true", "2020-01-05 10:00", "tekrar"),
        ("tr", "False", "2020-01-05 10:00", "büyük harf"),
        ("en", "false", "2020-01-05 10:00", "hello"),
        ("tr", None, "2020-01-05 10:00", "belirsiz"),
        ("tr", "false", "2020-01-06 09:00", None),
    ]
    data = []
    for i, (lang, rt, time, text) in enumerate(rows):
        row = {c: None for c in schemas.FLAGGED_POST_COLUMNS}
        row.update(tweetid=str(i), userid="u1", tweet_language=lang, is_retweet=rt, tweet_time=time, tweet_text=text,
                   follower_count="10" if i % 2 else "", following_count="x" if i == 1 else "20")
        data.append(row)
    return spark.createDataFrame(data, schemas.all_strings(schemas.FLAGGED_POST_COLUMNS))


def test_extract_flagged_edge_rows(spark):
    posts = flagged_rows(spark)
    got = corpus.extract_flagged(posts).orderBy("tweet_time").collect()
    assert [r.tweet_text for r in got] == ["merhaba", None, 'dedi "evet", sonra\ngitti']
    assert [r.follower_count for r in got] == [None, 10, 10]
    assert [r.following_count for r in got] == [20, 20, None]
    funnel = {r.name: r.rows for r in corpus.flagged_filter_funnel(posts).collect()}
    assert funnel == {"read": 8, "language": 7, "original": 4, "period": 3}


def test_csv_round_trip_keeps_every_value(spark, tmp_path):
    texts = [None, "", "  x  ", "a\nb", 'q"q', "\r\n", "a,b", " z ", '"', "\\", '\\"', "\t"]
    df = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "t string, i long")
    write_quoted_csv(df, str(tmp_path / "out"))
    back = read_corpus_csv(spark, str(tmp_path / "out"), df.schema)
    assert sorted(back.collect(), key=lambda r: r.i) == sorted(df.collect(), key=lambda r: r.i)
    first = open(next(p for p in (tmp_path / "out").iterdir() if p.name.endswith(".csv"))).readline()
    assert first.startswith('"t","i"')


def post(i, text="a", lang="tr", verified=True, full=None, retweet=False, followers=10):
    obj = {"id": i, "text": text, "lang": lang, "created_at": "Thu Jan 02 10:15:03 +0000 2020",
           "user": {"id": 100 + i, "followers_count": followers, "friends_count": 20, "description": "bio"},
           "collected_at": "2020-01-02T10:20:00.000001+00:00"}
    if verified is not None:
        obj["user"]["verified"] = verified
    if full is not None:
        obj["extended_tweet"] = {"full_text": full}
    if retweet:
        obj["retweeted_status"] = {"id": 1}
    return json.dumps(obj, ensure_ascii=False)


def test_queries_match_sql(spark, sf_dir, con):
    assert_same(corpus.run_extract_flagged(spark, sf_dir), con, corpus.FLAGGED_JANUARY_EXTRACT_SQL)
    assert_same(corpus.run_extract_verified(spark, sf_dir), con, corpus.VERIFIED_EXTRACT_SQL)
    assert_same(corpus.run_canonical_corpus(spark, sf_dir), con, corpus.CANONICAL_CORPUS_SQL)
    assert_same(corpus.run_extract_flagged_by_month(spark, sf_dir), con, corpus.FLAGGED_EXTRACT_BY_MONTH_SQL)
    assert_same(corpus.flagged_filter_funnel_table(spark, sf_dir), con, corpus.FLAGGED_FUNNEL_SQL)
    assert_same(corpus.archive_filter_funnel_table(spark, sf_dir), con, corpus.ARCHIVE_FUNNEL_SQL)


def test_shrink_matches_sql(spark, sf_dir, con):
    assert_same(corpus.run_shrink_archive_table(spark, sf_dir), con, corpus.SHRUNK_ARCHIVE_SQL)
    assert_same(corpus.run_reprocess_archive_buckets(spark, sf_dir), con, corpus.REPROCESSED_BUCKETS_SQL)


def folder_bytes(path):
    out = {}
    for base, _, files in os.walk(path):
        for f in files:
            with open(os.path.join(base, f), "rb") as fh:
                out[os.path.relpath(os.path.join(base, f), path)] = fh.read()
    return out


def test_jobs_hold_whole_days():
    counts = {("01", "00"): 2, ("01", "01"): 3, ("02", "00"): 0, ("03", "00"): 1, ("03", "01"): 9, ("04", "00"): 1}
    assert corpus._jobs(sorted(counts), counts, 6) == [sorted(counts)[:5], sorted(counts)[5:]]
    assert len(corpus._jobs(sorted(counts), counts, 1)) == 3  # the day without rows joins the next one
    assert corpus._jobs([], {}, 5) == []


def test_bucket_strings_survive(spark, sf_dir):
    rows = spark_rows(corpus.run_reprocess_archive_buckets(spark, sf_dir, days=["02"], hours=["05"]).select("day", "hour").distinct())
    assert rows in ([], [("02", "05")])


def test_null_markers_in_texts_survive_csv(spark, tmp_path):
    from pyspark.sql import types as T

    from postsift.sources.csv import read_corpus_csv, write_quoted_csv

    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType())])
    rows = [("\\N", None), ("\\\\N", ""), ("\\\\\\N", "N"), (None, "x\\N")]
    write_quoted_csv(spark.createDataFrame(rows, schema), str(tmp_path / "out"))
    assert sorted(map(str, read_corpus_csv(spark, str(tmp_path / "out"), schema).collect())) == sorted(map(str, spark.createDataFrame(rows, schema).collect()))
