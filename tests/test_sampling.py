"""Balancing, capping and splitting: exact counts, seeded, independent of partitioning."""

import math
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from postsift.operators import aggregations as agg
from postsift.operators import sampling


def examples(spark, pos, neg, partitions=None):
    rows = [(f"p{i % 7}", 1) for i in range(pos)] + [(f"n{i}", 0) for i in range(neg)]
    df = spark.createDataFrame(rows, "tweet string, label int")
    return df.repartition(partitions) if partitions else df


def chosen(df, **kw):
    rows, sizes, quota = sampling.balance_classes(df, **kw)
    return Counter((r.label, r.tweet) for r in rows.collect()), sizes, quota


def test_balance_fixture_counts(spark):
    got, sizes, quota = chosen(examples(spark, 5, 3))
    assert sizes == {0: 3, 1: 5} and quota == 3
    assert Counter(label for (label, _), n in got.items() for _ in range(n)) == {0: 3, 1: 3}
    got, _, _ = chosen(examples(spark, 5, 3), limit=2)
    assert sum(got.values()) == 4
    got, _, quota = chosen(examples(spark, 5, 0))
    assert quota == 0 and not got


def test_balance_never_reuses_rows_and_ignores_partitioning(spark):
    base = examples(spark, 300, 120)
    available = Counter((r.label, r.tweet) for r in base.collect())
    one, _, _ = chosen(examples(spark, 300, 120, 1))
    many, _, _ = chosen(examples(spark, 300, 120, 8))
    assert one == many
    assert all(n <= available[k] for k, n in one.items())
    assert sum(n for (label, _), n in one.items() if label == 1) == 120


def test_hot_text_is_folded_not_skewed(spark):
    rows = [("hot", 1)] * 5000 + [(f"n{i}", 0) for i in range(3000)] + [(f"p{i}", 1) for i in range(10)]
    df = spark.createDataFrame(rows, "tweet string, label int")
    got, _, quota = chosen(df)
    assert quota == 3000
    assert sum(n for (label, _), n in got.items() if label == 1) == 3000


def test_class_counts_keep_empty_class(spark):
    df = examples(spark, 4, 0)
    rows = {r.label: (r.examples, r.minority) for r in agg.class_counts(df).collect()}
    assert rows == {0: (0, 0), 1: (4, 0)}


def test_split_is_seeded_complete_and_near_three_quarters(spark):
    corpus, _, _ = sampling.balance_classes(examples(spark, 4000, 4000))
    sides = sampling.train_test_split(corpus).collect()
    assert len(sides) == 8000
    again = {(r.label, r.tweet, r.copy): r.side for r in sampling.train_test_split(corpus.repartition(3)).collect()}
    assert all(again[(r.label, r.tweet, r.copy)] == r.side for r in sides)
    n = len(sides)
    tests = sum(r.side == "test" for r in sides)
    assert abs(tests - 0.25 * n) <= 3 * math.sqrt(0.1875 * n) + 1
    hot = [r for r in sides if r.tweet == "p0"]
    assert {r.side for r in hot} == {"train", "test"}


@settings(max_examples=12, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d", "", "ç", "a b"]), st.integers(0, 1)), max_size=60),
    st.integers(1, 7),
    st.integers(0, 5),
)
def test_balance_properties(spark, rows, partitions, limit):
    df = spark.createDataFrame(rows, "tweet string, label int") if rows else spark.createDataFrame([], "tweet string, label int")
    got, sizes, quota = chosen(df, limit=limit)
    again, _, _ = chosen(df.repartition(partitions), limit=limit)
    available = Counter((label, text) for text, label in rows)
    expected = min(sizes.get(0, 0), sizes.get(1, 0))
    if limit:
        expected = min(expected, limit)
    assert quota == expected
    assert got == again
    assert all(n <= available[k] for k, n in got.items())
    per_label = Counter()
    for (label, _), n in got.items():
        per_label[label] += n
    assert per_label[0] == per_label[1] == expected or expected == 0 and not got
