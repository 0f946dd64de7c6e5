"""How accounts post: together, in bursts, and before which audience.

* ``coordinated_accounts``: accounts that post the same text as another account
  within a minute.
* ``posting_bursts``: each author's posts per hour against the week before.
* ``repost_audience``: the follower count that a reposted author last had
  before each repost.

Each compares a row with others near it in time. Windows over time ranges do
that without pairing rows, and they run inside cells of time, so a text or an
author with a large share of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postsift.functions.columns import full_text, posted_second
from postsift.sources import tables

HOUR = 3600
WEEK_HOURS = 168


def coordinated_accounts(archive: DataFrame, within: int = 60) -> DataFrame:
    """``user_id, posts, shared_posts, synced_posts`` of each account with original posts.

    ``shared_posts`` have a text that another account posted at any time,
    ``synced_posts`` one that another account posted at most ``within`` seconds
    before or after. Texts are compared exactly, through a 256-bit digest.

    Accounts that post a text are never paired. Of each second of a text only
    the lowest and the highest account are kept. Another account posted it near
    that second if those two differ over the seconds around it.
    """
    text = full_text()
    second = posted_second()
    original = F.col("id").isNotNull() & F.col("user.id").isNotNull() & F.col("created_at").isNotNull() & F.col("retweeted_status").isNull()
    lines = archive.where(original & (text != "")).select(
        F.col("user.id").alias("user_id"), "id", F.unhex(F.sha2(text, 256)).alias("said"), F.coalesce(second, F.lit(-HOUR)).alias("second")
    )
    seconds = lines.groupBy("said", "second").agg(F.min("user_id").alias("low"), F.max("user_id").alias("high"))
    shared = seconds.groupBy("said").agg(F.min("low").alias("_low"), F.max("high").alias("_high")).where("_low < _high").select("said")
    # A second near the edge of its hour also stands in the hour beyond that edge.
    hours = F.sequence(F.floor((F.col("second") - within) / HOUR), F.floor((F.col("second") + within) / HOUR))
    around = Window.partitionBy("said", "hour").orderBy("second").rangeBetween(-within, within)
    flags = (
        seconds.join(shared, "said")
        .select("*", F.explode(hours).alias("hour"))
        .withColumn("synced", (F.min("low").over(around) < F.max("high").over(around)) & (F.col("second") >= 0))
        .where(F.col("hour") == F.floor(F.col("second") / HOUR))
        .select("said", "second", "synced")
    )
    posts = lines.join(flags, ["said", "second"], "left").groupBy("user_id", "id").agg(
        F.max(F.col("synced").isNotNull()).alias("shared"), F.max(F.coalesce("synced", F.lit(False))).alias("synced")
    )
    return posts.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if("shared").alias("shared_posts"), F.count_if("synced").alias("synced_posts")
    )


def posting_bursts(archive: DataFrame) -> DataFrame:
    """``user_id, hour_start, posts, week_mean`` of each author and posting hour with posts.

    ``week_mean`` is the author's mean number of posts over the 168 hours before,
    hours without posts included. The window sees one row for each hour of an
    author, however many posts it has.
    """
    lines = archive.where(F.col("id").isNotNull() & F.col("user.id").isNotNull()).select(
        F.col("user.id").alias("user_id"), "id", F.floor(posted_second() / HOUR).alias("hour")
    )
    hours = lines.where(F.col("hour").isNotNull()).groupBy("user_id", "hour").agg(F.count_distinct("id").alias("posts"))
    week = Window.partitionBy("user_id").orderBy("hour").rangeBetween(-WEEK_HOURS, -1)
    return hours.select(
        "user_id",
        F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start"),
        "posts",
        (F.coalesce(F.sum("posts").over(week), F.lit(0)) / F.lit(float(WEEK_HOURS))).alias("week_mean"),
    )


def repost_audience(archive: DataFrame, cell: int = HOUR) -> DataFrame:
    """``id, created_at, author_id, followers, seen_at`` of every repost.

    ``followers`` is the count on the reposted author's own last line before the
    repost, the highest of several at that time, and ``seen_at`` its time.

    An author's lines are cut into cells of ``cell`` seconds. Each cell gets the
    last count seen before it, so no task needs all lines of an author.
    """
    second = posted_second()
    seen = F.struct(F.col("second"), F.col("followers"))
    in_cell = F.floor(F.col("second") / cell)
    sightings = (
        archive.select(F.col("user.id").alias("author_id"), F.col("user.followers_count").alias("followers"), second.alias("second"))
        .where(F.col("author_id").isNotNull() & F.col("followers").isNotNull() & F.col("second").isNotNull())
        .groupBy("author_id", "second")
        .agg(F.max("followers").alias("followers"))
        .select("author_id", in_cell.alias("cell"), "second", seen.alias("seen"))
    )
    reposts = archive.select("id", "created_at", F.col("retweeted_status.user.id").alias("author_id"), second.alias("second"))
    reposts = reposts.where(F.col("author_id").isNotNull())
    timed = reposts.where(F.col("second").isNotNull()).select("*", in_cell.alias("cell"), F.lit(True).alias("is_repost"))

    # One row for each cell of an author, with the last sighting in any earlier one.
    cells = sightings.select("author_id", "cell", "seen").unionByName(timed.select("author_id", "cell"), allowMissingColumns=True)
    earlier = Window.partitionBy("author_id").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    carried = cells.groupBy("author_id", "cell").agg(F.max("seen").alias("seen")).withColumn("seen", F.max("seen").over(earlier))
    carried = carried.where(F.col("seen").isNotNull()).select("author_id", "cell", F.col("seen.second").alias("second"), "seen")

    before = Window.partitionBy("author_id", "cell").orderBy("second").rangeBetween(Window.unboundedPreceding, -1)
    known = (
        timed.unionByName(sightings.unionByName(carried), allowMissingColumns=True)
        .withColumn("last", F.max("seen").over(before))
        .where("is_repost")
        .select("id", "created_at", "author_id", F.col("last.followers").alias("followers"), F.timestamp_seconds("last.second").alias("seen_at"))
    )
    untimed = reposts.where(F.col("second").isNull()).select("id", "created_at", "author_id")
    return known.unionByName(untimed, allowMissingColumns=True)


def find_coordinated_accounts(spark: SparkSession, root: str) -> DataFrame:
    return coordinated_accounts(tables.archive_posts(spark, root))


def find_posting_bursts(spark: SparkSession, root: str) -> DataFrame:
    return posting_bursts(tables.archive_posts(spark, root))


def find_repost_audience(spark: SparkSession, root: str) -> DataFrame:
    return repost_audience(tables.archive_posts(spark, root))


# --------------------------------------------------------------------------
# The same results in plain SQL (DuckDB dialect), over the tables as views.
# --------------------------------------------------------------------------

_POSTED = "strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y')::TIMESTAMPTZ AT TIME ZONE 'UTC'"

COORDINATED_ACCOUNTS_SQL = f"""
WITH lines AS (
  SELECT DISTINCT "user".id AS user_id, id, coalesce(extended_tweet.full_text, text) AS said, {_POSTED} AS posted
  FROM archive_posts
  WHERE id IS NOT NULL AND "user".id IS NOT NULL AND created_at IS NOT NULL AND retweeted_status IS NULL
    AND coalesce(extended_tweet.full_text, text) <> ''
),
posts AS (
  SELECT user_id, id,
         bool_or(EXISTS (FROM lines o WHERE o.said = l.said AND o.user_id <> l.user_id)) AS shared,
         bool_or(EXISTS (FROM lines o WHERE o.said = l.said AND o.user_id <> l.user_id
                         AND o.posted BETWEEN l.posted - INTERVAL 60 SECOND AND l.posted + INTERVAL 60 SECOND)) AS synced
  FROM lines l GROUP BY ALL
)
SELECT user_id, count(*) AS posts, count(*) FILTER (WHERE shared) AS shared_posts, count(*) FILTER (WHERE synced) AS synced_posts
FROM posts GROUP BY user_id
"""

POSTING_BURSTS_SQL = f"""
WITH hours AS (
  SELECT "user".id AS user_id, date_trunc('hour', {_POSTED}) AS hour_start, count(DISTINCT id) AS posts
  FROM archive_posts WHERE id IS NOT NULL AND "user".id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
)
SELECT h.user_id, h.hour_start, h.posts, CAST(coalesce(sum(b.posts), 0) / 168 AS DOUBLE) AS week_mean
FROM hours h LEFT JOIN hours b ON b.user_id = h.user_id
  AND b.hour_start >= h.hour_start - INTERVAL 168 HOUR AND b.hour_start < h.hour_start
GROUP BY ALL
"""

REPOST_AUDIENCE_SQL = f"""
WITH sightings AS (
  SELECT "user".id AS author_id, {_POSTED} AS seen_at, max("user".followers_count) AS followers
  FROM archive_posts
  WHERE "user".id IS NOT NULL AND "user".followers_count IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
),
reposts AS (
  SELECT id, created_at, retweeted_status."user".id AS author_id, {_POSTED} AS posted
  FROM archive_posts WHERE retweeted_status."user".id IS NOT NULL
)
SELECT r.id, r.created_at, r.author_id, s.followers, s.seen_at
FROM reposts r ASOF LEFT JOIN sightings s ON s.author_id = r.author_id AND s.seen_at < r.posted
"""
