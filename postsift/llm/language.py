"""The language of a text, from the words and letters seen in each language.

A known word scores by its logarithmic frequency in each language. An unknown
word backs off to its character n-grams, the longest length first, and uses
the first length of which the model knows any n-gram.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postsift.llm.arrow import string_values
from postsift.llm.holdout import bounded_sample, is_held_out
from postsift.llm.words import WordTable, word_lists

UNDETERMINED = "und"
#: Longest and shortest character n-grams of unknown words; words are padded with a space at both ends.
LONGEST, SHORTEST = 5, 1
#: A word or n-gram is kept if it makes up at least 1 in so many of its language.
KEPT = 20_000
#: Distinct words counted at a time.
AT_ONCE = 200_000


def grams_of(word: str, length: int) -> list[str]:
    padded = f" {word} "
    return [padded[i : i + length] for i in range(len(padded) - length + 1)]


def part_counts(texts: DataFrame) -> DataFrame:
    """``lang, length, part, n`` over all rows of ``texts`` (columns ``lang, text``).

    ``length`` is 0 for whole words, else that of an n-gram. Counts are combined
    before the shuffle.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, Counter] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, words in seen.items():
                by_length = {0: words} | {k: Counter() for k in range(SHORTEST, LONGEST + 1)}
                for word, n in words.items():
                    for k in range(SHORTEST, LONGEST + 1):
                        for gram in grams_of(word, k):
                            by_length[k][gram] += n
                for k, parts in by_length.items():
                    columns = [[lang] * len(parts), [k] * len(parts), list(parts), list(parts.values())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.string(), pa.int64()))],
                        names=["lang", "length", "part", "n"],
                    )
            seen.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), string_values(batch.column(1))):
                for words in word_lists(text):
                    seen.setdefault(lang, Counter()).update(words)
                if sum(map(len, seen.values())) > AT_ONCE:
                    yield from flush()
        yield from flush()

    counted = texts.select("lang", "text").mapInArrow(count, "lang string, length int, part string, n bigint")
    return counted.groupBy("lang", "length", "part").agg(F.sum("n").alias("n"))


@dataclass
class Model:
    """``rows[0]`` finds words, ``rows[k]`` n-grams of length k: their row in ``logs``, the log frequency by language."""

    languages: list[str]
    rows: dict[int, dict[str, int]]
    logs: np.ndarray

    def evidence(self, word: str) -> tuple[int, ...]:
        """Rows that speak for a word: its own, or those of the longest n-grams the model knows."""
        word = word if word.isalpha() else "".join(filter(str.isalpha, word))
        if not word:
            return ()
        if (row := self.rows[0].get(word)) is not None:
            return (row,)
        for length in range(LONGEST, SHORTEST - 1, -1):
            table = self.rows[length]
            if known := [table[g] for g in grams_of(word, length) if g in table]:
                return tuple(known)
        return (0,)


def fit(texts: DataFrame) -> Model:
    """A model of every language in ``texts`` (columns ``lang, text``); null languages and texts take no part.

    Of each language the model keeps the words and n-grams that make up at
    least 1 in ``KEPT`` of all of their length, so at most ``KEPT`` each.
    """
    counts = part_counts(texts.where(F.col("lang").isNotNull() & F.col("text").isNotNull())).checkpoint()
    sums = counts.groupBy("lang", "length").agg(F.sum("n").alias("n")).collect()
    totals = {(r.lang, r.length): r.n for r in sums}
    languages = sorted({r.lang for r in sums})
    rows: dict[int, dict[str, int]] = {k: {} for k in range(LONGEST + 1)}
    logs = [[0.0] * len(languages)]  # speaks for no language
    if languages:
        enough = F.create_map(*(F.lit(x) for (lang, k), n in totals.items() for x in (f"{k} {lang}", n / KEPT)))
        frequent = F.max(F.col("n") >= enough[F.concat_ws(" ", "length", "lang")])
        by_lang = F.collect_list(F.struct("lang", "n"))
        kept = counts.groupBy("length", "part").agg(frequent.alias("kept"), by_lang.alias("by_lang")).where("kept")
        for row in kept.select("length", "part", "by_lang").collect():
            n = dict(row.by_lang)
            rows[row.length][row.part] = len(logs)
            logs.append(np.log([(n.get(x, 0) + 0.1) / (totals.get((x, row.length), 0) + KEPT) for x in languages]))
    return Model(languages, rows, np.array(logs, dtype=np.float32))


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, lang_pred, score`` for every row of ``docs``.

    ``score`` is the share of the predicted language among all, from the mean
    evidence of a word. Ties go to the language first in order. Null texts,
    texts without a letter, and all texts if the model knows no language get
    ``und`` and a score of 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(**shared.value)
        table = WordTable(model.evidence)

        def judge(text: str | None) -> tuple[str, float]:
            sums, n = np.zeros(len(model.languages)), 0
            for words in word_lists(text or ""):
                parts = [p for p in table.look_up(words) if p]
                sizes = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
                at = np.fromiter(chain.from_iterable(parts), dtype=np.int64)
                sums += np.repeat(1 / sizes, sizes) @ model.logs[at]
                n += len(parts)
            if not n or not model.languages:
                return UNDETERMINED, 0.0
            odds = np.exp((sums - sums.max()) / n)
            best = int(odds.argmax())
            return model.languages[best], float(odds[best] / odds.sum())

        for batch in batches:
            judged = [judge(t) for t in string_values(batch.column(1))]
            columns = [pa.array([x for x, _ in judged], pa.string()), pa.array([x for _, x in judged], pa.float64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["id", "lang_pred", "score"])

    schema = T.StructType(
        [
            T.StructField("id", docs.schema[id_col].dataType),
            T.StructField("lang_pred", T.StringType()),
            T.StructField("score", T.DoubleType()),
        ]
    )
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(predict, schema)
    return found.withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, root: str, learn_from: int = 20_000) -> DataFrame:
    """Predicted language of the whole ``documents`` table.

    The model learns from about ``learn_from`` of the rows that are not held out.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    usable = docs.where(~is_held_out("doc_id") & F.col("lang").isNotNull())
    model = fit(bounded_sample(usable, "doc_id", learn_from))
    return identify(docs, model).select("doc_id", is_held_out("doc_id").alias("held_out"), "lang_pred", "score")
