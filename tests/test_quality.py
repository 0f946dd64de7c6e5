"""Repeated lines, re-sent posts and deduplication of the archive."""

from postsift.plans import quality
from tests.helpers import assert_same, norm


def test_repeat_report_matches_sql(spark, sf_dir, con):
    assert_same(quality.archive_repeat_report_table(spark, sf_dir), con, quality.ARCHIVE_REPEAT_REPORT_SQL)


def test_dedupe_keeps_first_collected_copy(spark, odd_dir):
    archive = spark.read.parquet(f"{odd_dir}/archive_posts.parquet")
    rows = archive.where("id IS NOT NULL").collect()
    first = {}
    for r in rows:
        if r.id not in first or r.collected_at < first[r.id]:
            first[r.id] = r.collected_at
    out = quality.dedupe_archive_posts(spark, odd_dir).collect()
    assert len(out) == len(first) == len({r.id for r in out})
    assert all(r.collected_at == first[r.id] for r in out)
    columns = out[0].__fields__
    originals = {norm(tuple(r)) for r in archive.select(*columns).collect()}
    assert all(norm(tuple(r)) in originals for r in out)
    again = quality.dedupe_posts(archive.repartition(5)).collect()
    assert sorted(map(norm, map(tuple, again)), key=repr) == sorted(map(norm, map(tuple, out)), key=repr)
