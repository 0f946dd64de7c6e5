"""Page addresses judged by rules, and where none fits by a small classifier.

The classifier is a logistic regression on hashed character n-grams of host
and path. It is trained on a small table of labelled addresses and reads
nothing but the address.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: Hosts and the start of their paths, with the verdict for them and all subdomains.
RULES = {"net/": BLOCK, "example.net/en/": ALLOW, "example.com/de/": BLOCK, "org/fr/": ALLOW}
#: Hash buckets and lengths of the n-grams.
BUCKETS, GRAMS = 1 << 14, range(3, 6)

#: Common first labels of a host that say nothing about its pages.
PREFIX = re.compile(r"^(www|m|blog)\.")

#: Labelled addresses to start from: unwanted topics and advertising, and ordinary pages.
UNWANTED = """
casino-royal.test/play online-casino.test/bonus bestcasino.test/en/1 win-big-casino.test/ poker-win.test/table
slots-jackpot.test/spin free-spins.test/now bets-online.test/odds sport-bets.test/en/2 freebets.test/offer
cheap-meds.test/order pills-online.test/buy buy-cheap-pills.test/en/3 viagra-shop.test/ cheap-replica.test/watches
adult-video.test/watch adults-only.test/en/4 xxx-tube.test/ sex-cams.test/live porn-free.test/video
spam-mailer.test/send spamlinks.test/en/5 link-farm.test/ backlinks-farm.test/seo click-ads.test/banner
ads-server.test/track adtrack.test/pixel track-ads.test/en/6 tracker-pixel.test/t free-money.test/loan
""".split()
ORDINARY = """
www.library.test/en/101 news.daily.test/de/2045.html blog.gardening.test/fr/77 university.test/physics/courses
m.weather.test/es/5120/ museum.test/visit recipes.test/bread.html docs.python.test/library www.city-council.test/en/9
travel.test/en/3311?page=2 history.test/articles/rome science.test/fr/8021 books.test/reviews/12 school.test/de/455
www.hospital.test/contact radio.test/en/618.html maps.test/streets football.test/results/2020 music.test/es/901/
encyclopedia.test/wiki/River www.theatre.test/en/7431 shop.tools.test/hammers forum.cycling.test/fr/2280 health.test/en/66
art.test/gallery/4 parliament.test/laws weather.test/en/3210 www.bakery.test/de/19 english.test/grammar nature.test/es/800
""".split()


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty for null and for addresses without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, as a struct ``rule, verdict``, or null. ``rules`` is a short list."""
    fitting = []
    for rule, verdict in rules.items():
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        fitting.append(F.when(fits, F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fitting)) if fitting else F.lit(None).cast("struct<size:int,rule:string,verdict:string>")


def features(host: str, path: str) -> np.ndarray:
    """Buckets of the distinct n-grams of host and path."""
    host, path = PREFIX.sub("", host), path.lower()
    found = {f"{kind}{text[i : i + n]}" for kind, text in (("h", f".{host}."), ("p", path)) for n in GRAMS for i in range(len(text) - n + 1)}
    return np.array(sorted({crc32(g.encode()) % BUCKETS for g in found}), dtype=np.int64)


def train(unwanted: list[str], ordinary: list[str], steps: int = 400, rate: float = 1.0, decay: float = 1e-3) -> np.ndarray:
    """Weights of the buckets, the last one the intercept, by gradient descent on the logistic loss."""
    addresses = [*unwanted, *ordinary]
    x = np.zeros((len(addresses), BUCKETS + 1))
    for row, address in zip(x, addresses):
        host, _, path = address.partition("/")
        at = features(host.removesuffix(".test"), "/" + path)
        row[at] = 1 / np.sqrt(max(1, len(at)))
        row[-1] = 1
    y = np.repeat([1.0, 0.0], [len(unwanted), len(ordinary)])
    weights = np.zeros(BUCKETS + 1)
    for _ in range(steps):
        weights -= rate * (x.T @ (1 / (1 + np.exp(-x @ weights)) - y) / len(y) * 10 + decay * weights)
    return weights


def judge(
    pages: DataFrame,
    url_col: str = "url",
    rules: dict[str, str] | None = None,
    unwanted: list[str] = UNWANTED,
    ordinary: list[str] = ORDINARY,
) -> DataFrame:
    """``pages`` with a struct ``_judged``: ``host, path, rule, verdict, score``.

    The longest rule that fits decides; else the classifier blocks from a
    ``score`` of 0.5 on. Null addresses have an empty host and path and are
    judged like any other. Repeated rows get the same verdict.
    """
    weights = train(unwanted, ordinary)

    @F.pandas_udf("double")
    def unwantedness(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for hosts, paths in batches:
            scores = []
            for host, path in zip(hosts, paths):
                at = features(host, path)
                scores.append(1 / (1 + np.exp(-weights[at].sum() / np.sqrt(max(1, len(at))) - weights[-1])))
            yield pd.Series(scores, dtype=float)

    host, path = split_url(F.col(url_col))
    rows = pages.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"))
    rule = longest_rule(F.col("host"), F.col("path"), RULES if rules is None else rules)
    scored = rows.withColumn("rule", rule).withColumn("score", unwantedness("host", "path"))
    verdict = F.coalesce("rule.verdict", F.when(F.col("score") >= 0.5, BLOCK).otherwise(ALLOW))
    return scored.select("row.*", F.struct("host", "path", F.col("rule.rule").alias("rule"), verdict.alias("verdict"), "score").alias("_judged"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on every address of the ``pages`` table."""
    return judge(spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")).select("page_id", "_judged.*")
