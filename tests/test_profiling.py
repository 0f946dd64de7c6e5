"""Profiles of accounts, posts and archive buckets."""

from postsift.operators import aggregations as agg
from postsift.plans import profiling
from tests.helpers import assert_same


def test_profiles_match_sql(spark, sf_dir, con):
    assert_same(profiling.profile_accounts(spark, sf_dir), con, profiling.ACCOUNTS_PER_MONTH_SQL)
    assert_same(profiling.accounts_per_month_single_label(spark, sf_dir), con, profiling.ACCOUNTS_PER_MONTH_SINGLE_LABEL_SQL)
    assert_same(profiling.profile_dataset(spark, sf_dir), con, profiling.ACCOUNT_COVERAGE_SQL)
    assert_same(profiling.posts_per_account(spark, sf_dir), con, profiling.POSTS_PER_ACCOUNT_SQL)
    assert_same(profiling.flagged_posts_per_month(spark, sf_dir), con, profiling.FLAGGED_POSTS_PER_MONTH_SQL)
    assert_same(profiling.top_posting_accounts(spark, sf_dir), con, profiling.TOP_POSTING_ACCOUNTS_SQL)
    assert_same(profiling.archive_bucket_report(spark, sf_dir), con, profiling.ARCHIVE_BUCKET_REPORT_SQL)


def test_month_histogram_order_and_labels(spark):
    accounts = spark.createDataFrame(
        [("1", "2019-03-07"), ("2", None), ("3", "2019-03-"), ("4", "2019-03-07 10:00"), ("5", "n/a"), ("6", "2018-12-01")],
        "userid string, account_creation_date string",
    )
    rows = [tuple(r) for r in agg.accounts_per_month(accounts).collect()]
    assert rows == [("2018-12", 1), ("2019-03", 2), ("null", 1), ("unknown", 2)]
    single = [tuple(r) for r in agg.accounts_per_month(accounts, null_label=None).collect()]
    assert single == [("2018-12", 1), ("2019-03", 2), ("unknown", 3)]


def test_pairs_count_null_dates_apart(spark):
    posts = spark.createDataFrame(
        [("u1", None), ("u1", None), ("u1", "2019-01-01"), ("u1", "2019-01-01 00:00"), ("u2", "")],
        "userid string, account_creation_date string",
    )
    accounts = spark.createDataFrame([("u1",), ("u3",)], "userid string")
    assert tuple(agg.account_coverage(accounts, posts).first()) == (2, 4)
    assert tuple(agg.approx_account_coverage(accounts, posts).first()) == (2, 4)


def test_approximate_counts_are_close(spark, sf_dir, con):
    est = profiling.approx_account_coverage(spark, sf_dir).first()
    exact = con.execute("SELECT count(*) FROM (SELECT DISTINCT userid, account_creation_date FROM flagged_posts)").fetchone()[0]
    assert abs(est.post_accounts_estimate - exact) <= 0.05 * exact
    hours = {(r.day, r.hour): r for r in profiling.approx_authors_per_hour(spark, sf_dir).collect()}
    truth = con.execute(
        'SELECT day, hour, count(*), count(DISTINCT "user".id) FROM archive_posts WHERE id IS NOT NULL GROUP BY 1, 2'
    ).fetchall()
    assert len(hours) == len(truth)
    for day, hour, posts, authors in truth:
        r = hours[(day, hour)]
        assert r.posts == posts
        assert r.authors_estimate == authors if authors < 100 else abs(r.authors_estimate - authors) <= 0.05 * authors


def test_top_accounts_break_ties_by_id(spark):
    posts = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "userid string")
    assert [tuple(r) for r in agg.top_accounts(posts, 2).collect()] == [(1, "c", 2), (2, "a", 1)]


def test_describe_sources(spark, sf_dir):
    rows = profiling.describe_sources(spark, sf_dir).collect()
    by_source = {}
    for r in rows:
        by_source.setdefault(r.source, []).append(r)
    assert set(by_source) == {"archive_posts", "flagged_posts", "flagged_accounts"}
    extended = next(r for r in by_source["archive_posts"] if r.column_name == "extended_tweet")
    assert extended.data_type == "struct<full_text:string>"
    assert all(r.data_type == "string" for r in by_source["flagged_posts"])
    assert [r.position for r in sorted(by_source["flagged_accounts"], key=lambda r: r.position)] == list(range(1, 11))
    assert len({r.rows for r in by_source["flagged_posts"]}) == 1
