import pytest
from pyspark.sql import functions as F

from postsift.llm import mixing

SCHEMA = "doc_id bigint, text string, source string, size string, shards int"


def capped(sizes, share=1.5, most=2.0):
    """Targets by repeated resharing."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {n: (5, 2, 1)[i % 3] for i, n in enumerate(names)}
    fixed, total = {}, share * sum(sizes.values())
    while True:
        free = [n for n in names if n not in fixed]
        left = total - sum(fixed.values())
        targets = {n: left * weight[n] / sum(weight[f] for f in free) for n in free}
        over = [n for n in free if targets[n] > most * sizes[n] + 1e-9]
        if not over:
            return fixed | targets
        fixed |= {n: most * sizes[n] for n in over}


def make(spark, n=900):
    hot = lambda i: "hot" if i % 3 else [None, "b", "a", "zz", "é"][i // 3 % 5]
    rows = [(i, "w " * (i * 7 % 41) + "\x0bend\tof it", hot(i), "x", 1) for i in range(n)]
    rows += [(n, None, "hot", "x", 1), (n + 1, "", "empty", "x", 1), (None, "some words", "b", "x", 1), (5, "again 5", "a", "x", 1), (5, "again 5", "a", "x", 1)]
    return rows, spark.createDataFrame(rows, SCHEMA)


def test_targets_are_met_to_the_word(spark):
    rows, docs = make(spark)
    sizes = {}
    for _, text, source, *_ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    drawn = mixing.draw(docs).select("doc_id", "source", "_draw.*").collect()
    assert len(drawn) == len(rows)
    want, taken = capped(sizes), {}
    for r in drawn:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        assert 0 <= r.taken <= 2 * r.size
        assert len(r.shards) == -(-r.taken // r.size) if r.size else r.taken == 0
        taken[r.source] = taken.get(r.source, 0) + r.taken
    assert all(taken[s] == round(want[s]) for s in want)
    again = mixing.draw(docs.repartition(7)).select("doc_id", "source", "_draw.*").collect()
    assert sorted(map(str, drawn)) == sorted(map(str, again))


def test_mixed_texts_hold_what_was_drawn(spark):
    _, docs = make(spark, 200)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    drawn = sum(r.taken for r in mixing.draw(docs).select("_draw.taken").collect())
    assert sum(len(r.text.split()) for r in mixed.collect()) == drawn


def test_shards_get_equal_quotas(spark):
    blocks = spark.createDataFrame([(s, b, c) for s, c in (("x", 2), (None, 1)) for b in range(32)], "name string, block int, copies bigint").selectExpr("struct(name) AS source", "block", "copies")
    dealt = [s for r in mixing._shards(blocks, 3, 1).collect() for s in r.shards]
    assert sorted(dealt) == sorted(list(range(8)) * 12)


def test_very_many_sources(spark):
    """Targets of 2,000 sources, a third of all words in one of them, equal those of repeated resharing."""
    sizes = {f"host{i}": i * 7919 % 1000 for i in range(2_000)} | {"hot": 500_000, None: 40}
    table = spark.createDataFrame(list(sizes.items()), "name string, size bigint").selectExpr("struct(name) AS source", "size")
    got = {r.source.name: r.target for r in mixing.source_targets(table).collect()}
    want = capped(sizes)
    assert got.keys() == want.keys() and all(got[s] == pytest.approx(want[s]) for s in want)


def test_ranks_are_those_of_one_sort(spark):
    values = [(i * 7919 % 5003,) for i in range(5000)] + [(None,)]
    rows = mixing.ranked(spark.createDataFrame(values, "v int"), F.asc_nulls_last("v")).orderBy("rank").collect()
    assert [r.v for r in rows] == sorted(v for v, in values if v is not None) + [None]
    assert [r["rank"] for r in rows] == list(range(1, 5002)) and {r.total for r in rows} == {5001}


def test_empty_table(spark):
    _, docs = make(spark, 3)
    assert mixing.draw(docs.limit(0)).collect() == []
