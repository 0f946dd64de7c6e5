"""Text normalisation jobs over the flagged posts, against Python's own functions."""

import unicodedata
from collections import Counter

from postsift.plans import text
from tests.helpers import assert_same


def python_normalize(t):
    t = " ".join(t.split())
    t = unicodedata.normalize("NFKC", t)
    t = "".join(c for c in t if not unicodedata.combining(c))
    return t.replace("I", "ı").replace("İ", "i").casefold()


def by_id(df):
    return {r.tweetid: r.text for r in df.collect()}


def test_text_jobs_match_python(spark, sf_dir, con):
    source = {r.tweetid: r.tweet_text for r in spark.read.parquet(f"{sf_dir}/flagged_posts.parquet").collect()}
    cases = [
        (text.unicode_normalize_texts, lambda t: unicodedata.normalize("NFKC", t)),
        (text.strip_combining_texts, lambda t: "".join(c for c in t if not unicodedata.combining(c))),
        (text.fold_case_texts, lambda t: t.replace("I", "ı").replace("İ", "i").casefold()),
        (text.normalize_texts, python_normalize),
        (text.collapse_whitespace_texts, lambda t: " ".join(t.split())),
    ]
    for job, fn in cases:
        got = by_id(job(spark, sf_dir))
        assert got == {k: (None if v is None else fn(v)) for k, v in source.items()}, job.__name__
    assert_same(text.collapse_whitespace_texts(spark, sf_dir), con, text.COLLAPSED_WHITESPACE_SQL)


def test_normalized_training_corpus(spark, sf_dir):
    rows = text.normalize_training_corpus(spark, sf_dir).collect()
    assert rows and all(r.normalized == python_normalize(r.tweet) for r in rows)
    seen = {0: Counter(), 1: Counter()}
    for r in rows:
        seen[r.label].update(set(r.normalized.split(" ")) - {""})
    size = Counter(r.label for r in rows)
    odds = lambda label, word: (seen[label][word] + 0.5) / (size[label] - seen[label][word] + 0.5)
    words = text.distinctive_words(spark, sf_dir).collect()
    assert {r.word: (r.flagged_texts, r.verified_texts) for r in words} == {w: (seen[1][w], seen[0][w]) for w in seen[0] | seen[1]}
    assert all(abs(r.odds_ratio / (odds(1, r.word) / odds(0, r.word)) - 1) < 1e-9 for r in words)
