import random

from postsift.operators.components import connected_components


def brute(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def components(spark, pairs):
    rows = connected_components(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.component for r in rows}


def test_random_graph_path_and_star(spark):
    rng = random.Random(7)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    pairs += [(1000 + i, 1001 + i) for i in range(40)]
    pairs += [(2000, 2001 + i) for i in range(50)] + [(-5, 2050)]
    pairs = [(a, b) for a, b in pairs if a != b]
    assert components(spark, pairs) == brute(pairs)


def test_self_links_repeats_and_empty(spark):
    assert components(spark, [(1, 1), (2, 3), (3, 2), (2, 3)]) == {2: 2, 3: 2}
    assert components(spark, []) == {}
