"""Projections onto the shared shapes: the six canonical columns, labelled
examples, and one-line text records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.functions.columns import full_text, render_record, single_line, to_count


def canonical_from_flat(df: DataFrame) -> DataFrame:
    """The six canonical columns of a flagged-release row; counts parsed to bigint."""
    return df.select(
        F.col("user_profile_description"),
        to_count("follower_count").alias("follower_count"),
        to_count("following_count").alias("following_count"),
        F.col("account_creation_date"),
        F.col("tweet_text"),
        F.col("tweet_time"),
    )


def canonical_from_nested(df: DataFrame) -> DataFrame:
    """The six canonical columns of an archive post; times stay unparsed strings."""
    return df.select(
        F.col("user.description").alias("user_profile_description"),
        F.col("user.followers_count").alias("follower_count"),
        F.col("user.friends_count").alias("following_count"),
        F.col("user.created_at").alias("account_creation_date"),
        full_text().alias("tweet_text"),
        F.col("created_at").alias("tweet_time"),
    )


def with_label(df: DataFrame, label: int, text: str = "tweet_text") -> DataFrame:
    """Keep the text as ``tweet`` and add a constant class label."""
    return df.select(F.col(text).alias("tweet"), F.lit(label).cast("int").alias("label"))


def archive_record_line(df: DataFrame) -> DataFrame:
    """``day, hour, line`` of archive posts already restricted to complete records."""
    return df.select(
        "day",
        "hour",
        render_record(
            single_line(full_text()),
            F.col("user.followers_count"),
            F.col("user.friends_count"),
            F.col("user.verified"),
        ).alias("line"),
    )


def flagged_text_line(df: DataFrame, text: str = "tweet_text") -> DataFrame:
    """One cleaned line per flagged post."""
    return df.select(single_line(text).alias("line"))
