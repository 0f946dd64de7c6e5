"""Declared schemas and column lists shared by every job.

Nothing here is inferred at read time: the archive and the flagged release
are read under these schemas so that a field missing from a whole batch
reads as null instead of failing analysis, and so that hour folders such as
``02`` stay strings.
"""

from __future__ import annotations

from pyspark.sql import types as T

USER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("id_str", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("followers_count", T.LongType()),
        T.StructField("friends_count", T.LongType()),
        T.StructField("statuses_count", T.LongType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("verified", T.BooleanType()),
    ]
)

EXTENDED_TWEET = T.StructType([T.StructField("full_text", T.StringType())])

RETWEETED_STATUS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("id_str", T.StringType()),
        T.StructField(
            "user",
            T.StructType(
                [
                    T.StructField("id", T.LongType()),
                    T.StructField("screen_name", T.StringType()),
                ]
            ),
        ),
    ]
)

ENTITIES = T.StructType(
    [
        T.StructField("hashtags", T.ArrayType(T.StringType())),
        T.StructField("urls", T.ArrayType(T.StringType())),
        T.StructField("user_mentions", T.ArrayType(T.StringType())),
    ]
)

DELETE_NOTICE = T.StructType(
    [
        T.StructField(
            "status",
            T.StructType(
                [
                    T.StructField("id", T.LongType()),
                    T.StructField("user_id", T.LongType()),
                ]
            ),
        ),
        T.StructField("timestamp_ms", T.StringType()),
    ]
)

# Fields of one post as the service writes it, in output order.
POST_FIELDS = [
    T.StructField("id", T.LongType()),
    T.StructField("id_str", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("timestamp_ms", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("truncated", T.BooleanType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("in_reply_to_status_id", T.LongType()),
    T.StructField("in_reply_to_user_id", T.LongType()),
    T.StructField("quoted_status_id", T.LongType()),
    T.StructField("user", USER),
    T.StructField("extended_tweet", EXTENDED_TWEET),
    T.StructField("retweeted_status", RETWEETED_STATUS),
    T.StructField("entities", ENTITIES),
]

BUCKET_FIELDS = [
    T.StructField("day", T.StringType()),
    T.StructField("hour", T.StringType()),
]

COLLECTED_AT = T.StructField("collected_at", T.TimestampType())

CORRUPT_RECORD = "_corrupt_record"

# One raw line of the collected archive: a post, a delete notice, or a line
# that failed to parse (kept whole in ``_corrupt_record``).
ARCHIVE_LINE = T.StructType(
    POST_FIELDS
    + [
        T.StructField("delete", DELETE_NOTICE),
        COLLECTED_AT,
        T.StructField(CORRUPT_RECORD, T.StringType()),
    ]
)

# A typed post row with its hour bucket, as kept by the shrink and ingest jobs.
ARCHIVE_POST = T.StructType(POST_FIELDS + BUCKET_FIELDS + [COLLECTED_AT])
ARCHIVE_POST_COLUMNS = [f.name for f in ARCHIVE_POST.fields]

# The six columns both class corpora share, in this order.
CANONICAL_COLUMNS = [
    "user_profile_description",
    "follower_count",
    "following_count",
    "account_creation_date",
    "tweet_text",
    "tweet_time",
]

# Columns of the flagged-post release, in release order. All are strings on disk.
FLAGGED_POST_COLUMNS = [
    "tweetid",
    "userid",
    "user_display_name",
    "user_screen_name",
    "user_reported_location",
    "user_profile_description",
    "user_profile_url",
    "follower_count",
    "following_count",
    "account_creation_date",
    "account_language",
    "tweet_language",
    "tweet_text",
    "tweet_time",
    "tweet_client_name",
    "in_reply_to_userid",
    "in_reply_to_tweetid",
    "quoted_tweet_tweetid",
    "is_retweet",
    "retweet_userid",
    "retweet_tweetid",
    "latitude",
    "longitude",
    "quote_count",
    "reply_count",
    "like_count",
    "retweet_count",
    "hashtags",
    "urls",
    "user_mentions",
]

# Columns of the flagged-account roster, in release order.
FLAGGED_ACCOUNT_COLUMNS = [
    "userid",
    "user_display_name",
    "user_screen_name",
    "user_reported_location",
    "user_profile_description",
    "user_profile_url",
    "follower_count",
    "following_count",
    "account_creation_date",
    "account_language",
]

# Columns of the release that hold counts and become bigint when typed.
FLAGGED_POST_COUNT_COLUMNS = [
    "follower_count",
    "following_count",
    "quote_count",
    "reply_count",
    "like_count",
    "retweet_count",
]
FLAGGED_ACCOUNT_COUNT_COLUMNS = ["follower_count", "following_count"]


def all_strings(columns: list[str]) -> T.StructType:
    """Schema of a headered CSV release read without type inference."""
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])
