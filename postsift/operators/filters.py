"""Row predicates of the extract jobs, as Columns.

Each is a plain comparison, so Catalyst pushes it into the Parquet, JSON or
CSV scan. A row whose predicate is null is dropped by ``where``, which is how
``False``, ``TR`` and nulls fail the exact, case-sensitive tests.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.functions.columns import col_of


def in_language(c: Column | str, language: str = "tr") -> Column:
    """Exact, case-sensitive language code match."""
    return col_of(c) == F.lit(language)


def is_original_flat(c: Column | str = "is_retweet") -> Column:
    """An original post of the flat release: the flag is exactly the string ``false``."""
    return col_of(c) == F.lit("false")


def is_original_nested(df: DataFrame, field: str = "retweeted_status") -> Column:
    """An original archive post: no ``retweeted_status``. A batch without the field has none."""
    if field not in df.columns:
        return F.lit(True)
    return F.col(field).isNull()


def in_period(c: Column | str, period: str = "2020-01") -> Column:
    """Substring test on the posting time; not a date range."""
    return col_of(c).contains(period)


def is_verified(c: Column | str = "user.verified") -> Column:
    """The author is verified; a null flag fails."""
    return col_of(c) == F.lit(True)


def is_post(c: Column | str = "id") -> Column:
    """An archive line that is a post, not a delete notice or an unparseable line."""
    return col_of(c).isNotNull()


def has_text(c: Column | str = "tweet_text") -> Column:
    return col_of(c).isNotNull()


def require_fields(*cols: Column | str) -> Column:
    """Every listed field is set."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & col_of(c).isNotNull()
    return cond


def flagged_original(language: str = "tr") -> Column:
    """Original posts of the flagged release in one language."""
    return in_language("tweet_language", language) & is_original_flat("is_retweet")


def archive_original(df: DataFrame, language: str = "tr") -> Column:
    """Original archive posts in one language: what the shrink job keeps."""
    return in_language("lang", language) & is_original_nested(df)
