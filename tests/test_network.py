"""Account matching, repost influence, daily hashtags and announced deletions."""

from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np

from postsift.plans import network, quality
from tests.helpers import assert_same


def test_roster_matches_sql(spark, sf_dir, con):
    assert_same(network.match_roster_to_posts(spark, sf_dir), con, network.ROSTER_MATCHES_SQL)


def test_deleted_posts_match_sql(spark, sf_dir, con):
    assert_same(quality.apply_delete_notices(spark, sf_dir), con, quality.UNDELETED_POSTS_SQL)


def influence_by_solving(links, damping=0.85):
    names = sorted({x for pair in links for x in pair})
    place = {x: i for i, x in enumerate(names)}
    n = len(names)
    move = np.zeros((n, n))
    for (u, v), w in Counter(links).items():
        move[place[v], place[u]] += w
    made = move.sum(axis=0)
    move = np.where(made > 0, move / np.where(made > 0, made, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - damping * move, np.full(n, (1 - damping) / n))))


def test_influence_equals_linear_solution(spark):
    # "a" and "b" repost each other, "d" itself; "c" and "f" repost nobody.
    links = [("a", "b"), ("b", "a"), ("a", "c"), ("a", "c"), ("d", "d"), ("d", "a"), ("e", "f"), ("b", "f")]
    rows = [(str(i), u, v) for i, (u, v) in enumerate(links)]
    rows += [rows[0], ("99", "z", None)]
    posts = spark.createDataFrame(rows, "tweetid string, userid string, retweet_userid string")
    got = {r.userid: r for r in network.amplified_accounts(posts).collect()}
    want = influence_by_solving(links)
    assert got.keys() == want.keys()
    assert all(abs(got[k].influence / want[k] - 1) < 1e-3 for k in want)
    assert (got["c"].reposts, got["c"].reposters) == (2, 1)
    assert (got["e"].reposts, got["e"].reposters) == (0, 0)
    assert network.amplified_accounts(posts.where("retweet_userid IS NULL")).count() == 0


def test_rounds_of_influence_do_not_carry_ids(spark):
    # Ids made up for the test, so long that every place that keeps them shows in the size of the checkpoints.
    accounts = [Random(i).randbytes(4000).hex() for i in range(40)]
    rows = [(str(i), u, accounts[i - 1]) for i, u in enumerate(accounts)]
    posts = spark.createDataFrame(rows, "tweetid string, userid string, retweet_userid string")
    kept = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    size = lambda: sum(f.stat().st_size for f in kept.rglob("part-*"))
    before = size()
    got = network.amplified_accounts(posts).collect()
    assert all(abs(r.influence * len(accounts) - 1) < 1e-3 for r in got) and len(got) == len(accounts)
    assert size() - before < 8 * sum(map(len, accounts))


def test_top_hashtags_equal_a_plain_count(spark, odd_dir):
    archive = spark.read.parquet(f"{odd_dir}/archive_posts.parquet")
    authors, posts = defaultdict(set), defaultdict(set)
    for r in archive.where("id IS NOT NULL AND user.id IS NOT NULL").select("day", "id", "user.id", "entities.hashtags").collect():
        for tag in r[3] or []:
            if tag:
                key = r[0], tag.replace("I", "ı").replace("İ", "i").casefold()
                authors[key].add(r[2])
                posts[key].add(r[1])
    want = []
    for day in {d for d, _ in authors}:
        tags = sorted((t for d, t in authors if d == day), key=lambda t: (-len(authors[day, t]), t.encode()))[:10]
        want += [(day, i, t, len(authors[day, t]), len(posts[day, t])) for i, t in enumerate(tags, 1)]
    assert want
    assert sorted(map(tuple, network.top_hashtags(archive).collect())) == sorted(want)
