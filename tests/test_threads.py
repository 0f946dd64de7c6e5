"""Posts grouped into threads by their references."""

from collections import defaultdict

from postsift.plans.threads import threads

SCHEMA = (
    "id bigint, user struct<id:bigint>, retweeted_status struct<id:bigint>, "
    "in_reply_to_status_id bigint, quoted_status_id bigint"
)


def by_walking(rows):
    near, lines = defaultdict(set), defaultdict(list)
    for r in rows:
        near[r.id]
        lines[r.id].append(r)
        for other in (r.repeats, r.in_reply_to_status_id, r.quoted_status_id):
            if other is not None:
                near[r.id].add(other)
                near[other].add(r.id)
    seen, found = set(), []
    for start in sorted(near):
        if start in seen:
            continue
        waiting, members = [start], {start}
        while waiting:
            new = near[waiting.pop()] - members
            members |= new
            waiting += new
        seen |= members
        inside = [r for m in members for r in lines.get(m, [])]
        found.append((
            start,
            len({r.id for r in inside}),
            len({r.id for r in inside if r.repeats is not None}),
            len({r.author for r in inside} - {None}),
        ))
    return found


def test_threads_equal_a_walk_over_references(spark, odd_dir):
    archive = spark.read.parquet(f"{odd_dir}/archive_posts.parquet")
    rows = archive.where("id IS NOT NULL").selectExpr(
        "id", "user.id AS author", "retweeted_status.id AS repeats", "in_reply_to_status_id", "quoted_status_id"
    ).collect()
    want = by_walking(rows)
    assert any(t[1] > 2 for t in want)
    assert sorted(map(tuple, threads(archive).collect())) == want


def test_circles_chains_repeats_and_missing_posts(spark):
    rows = [
        (5, (1,), None, 6, None), (6, (2,), None, 7, None), (7, (1,), None, None, 5),
        (20, (3,), (10,), None, None), (20, (3,), (10,), None, None), (21, None, (10,), 21, None),
        (30, (None,), None, None, None), (None, (9,), (5,), None, None),
    ]
    rows += [(100 + i, (i,), None, 99 + i, None) for i in range(1, 30)]
    got = sorted(map(tuple, threads(spark.createDataFrame(rows, SCHEMA)).collect()))
    assert got == [(5, 3, 0, 2), (10, 2, 2, 1), (30, 1, 0, 0), (100, 29, 0, 29)]
    assert threads(spark.createDataFrame([], SCHEMA)).count() == 0
