"""Scalar ``Column -> Column`` functions, all built from Spark's own expressions.

They run inside whole-stage code generation; nothing here calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space: the Unicode White_Space property plus
# the four information separators U+001C to U+001F. This is the same set as
# Python's str.isspace, written as a Java regular-expression class.
WHITE_SPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)

# Control characters and space, U+0000 to U+0020, which Java's String.trim strips.
LOW_CONTROL_CLASS = "[\\x00-\\x20]"

# Line feed, carriage return and tab: the breaks a one-line export must remove.
LINE_BREAK_RUN = "[\\n\\r\\t]+"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_count(c: Column | str) -> Column:
    """Integer value of a count string; null when null, empty or not an integer."""
    return col_of(c).try_cast("bigint")


def full_text(extended: Column | str = "extended_tweet.full_text", short: Column | str = "text") -> Column:
    """The long text of a post when it has one (an empty string counts), else the short text."""
    return F.coalesce(col_of(extended), col_of(short))


def month_bucket(c: Column | str, null_label: str | None = "null", bad_label: str = "unknown") -> Column:
    """Year and month of a ``YYYY-MM-DD``-like string, without validating digits.

    The string is split on every ``-`` with trailing empty pieces dropped; exactly
    three pieces give ``piece1-piece2``. Any other count gives ``bad_label``; a null
    gives ``null_label`` (``None`` folds nulls into ``bad_label``).
    """
    c = col_of(c)
    pieces = F.split(F.regexp_replace(c, "-+\\z", ""), "-")
    month = F.when(
        F.size(pieces) == 3, F.concat_ws("-", F.element_at(pieces, 1), F.element_at(pieces, 2))
    ).otherwise(F.lit(bad_label))
    return F.when(c.isNull(), F.lit(null_label if null_label is not None else bad_label)).otherwise(month)


def single_line(c: Column | str) -> Column:
    """Trim U+0000..U+0020 from both ends, then turn each LF/CR/tab run into one space."""
    trimmed = F.regexp_replace(
        col_of(c), f"^{LOW_CONTROL_CLASS}+|{LOW_CONTROL_CLASS}+\\z", ""
    )
    return F.regexp_replace(trimmed, LINE_BREAK_RUN, " ")


def collapse_whitespace(c: Column | str) -> Column:
    """Strip white space at both ends and reduce each inner run to one U+0020."""
    runs = F.regexp_replace(col_of(c), f"{WHITE_SPACE_CLASS}+", " ")
    return F.regexp_replace(runs, "^ | \\z", "")


def render_record(text: Column | str, followers: Column | str, friends: Column | str, verified: Column | str) -> Column:
    """One export line: text, follower count, friend count and verified flag, comma-joined.

    ``concat_ws`` skips nulls, so callers require every field first.
    """
    return F.concat_ws(
        ",",
        col_of(text),
        col_of(followers).cast("string"),
        col_of(friends).cast("string"),
        F.when(col_of(verified), F.lit("true")).otherwise(F.lit("false")),
    )


def record_is_verified(line: Column | str) -> Column:
    """True when the last comma-separated field of an export line contains ``true``."""
    return F.substring_index(col_of(line), ",", -1).contains("true")


def record_text(line: Column | str) -> Column:
    """The text of an export line: everything before its last three comma fields."""
    return F.regexp_extract(col_of(line), "(?s)^(.*),[^,]*,[^,]*,[^,]*\\z", 1)


def text_score(text: Column | str, scale: float = 280.0) -> Column:
    """Stand-in score of a text: its length in code points over ``scale``, capped at 1."""
    return F.least(F.lit(1.0), F.char_length(col_of(text)) / F.lit(scale))


# Posting times are written like ``Thu Jan 02 10:15:03 +0000 2020``. Spark
# parses no day-of-week names, so the first four characters are skipped.
POSTED_FORMAT = "MMM dd HH:mm:ss Z yyyy"


def posted_at(c: Column | str = "created_at") -> Column:
    """The posting time of a post as a UTC timestamp (null when it does not parse)."""
    return F.try_to_timestamp(F.substring(col_of(c), 5, 64), F.lit(POSTED_FORMAT))


def posted_second(c: Column | str = "created_at") -> Column:
    """The posting time in seconds since 1970, null when it does not parse."""
    return F.unix_seconds(posted_at(c))
