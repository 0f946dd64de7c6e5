"""Quality of texts by a linear classifier on words, learned from labelled examples.

A text counts by which words, and pairs of neighbouring words, it holds. Each
of these indicators is scaled by how much likelier it is in good texts than in
bad ones (its naive Bayes log-count ratio). A support vector machine with
hinge loss then weighs them; dual coordinate descent fits it, one example at a
time. Examples kept apart from the fit turn its margins into probabilities.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postsift.llm.arrow import string_values
from postsift.llm.holdout import bounded_sample, is_held_out

#: Places that indicators are hashed to. The first stands for a word, or a pair of words, three times in a row.
PLACES, REPEATED = 1 << 18, 0
#: Characters of a text that are split at a time.
TEXT_PART = 1 << 20
#: Greatest weight of an example, most passes over them, and the change of weight at which the fit ends.
COST, PASSES, SETTLED = 1.0, 20, 1e-2
#: One in so many examples sets the probabilities instead of the weights.
KEPT_APART = 5


def indicators(text: str | None) -> np.ndarray:
    """The places of all words and neighbouring pairs in a text, each once, ascending."""
    found, before, start = [], np.empty(0, dtype=np.int64), 0
    text = text or ""
    while start < len(text):
        end = text.find(" ", start + TEXT_PART)
        end = end if end >= 0 else len(text)
        new = text[start:end].lower().encode().split()
        words = np.concatenate([before, np.fromiter(map(zlib.crc32, new), dtype=np.int64, count=len(new))])
        pairs = words[:-1] * 31 + words[1:] * 1_000_003
        again = any(((words[: -2 * k] == words[k:-k]) & (words[k:-k] == words[2 * k :])).any() for k in (1, 2))
        found.append(np.unique(np.concatenate([words, pairs]) % (PLACES - 1)) + 1)
        if again:
            found.append(np.array([REPEATED]))
        before, start = words[-4:], end
    return np.unique(np.concatenate(found)) if found else before


@dataclass
class Model:
    """``ratios`` are the indicators' log-count ratios, ``weights`` those times the fitted weights."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, places: np.ndarray) -> float:
        """Signed distance of a text from the boundary; its scaled indicators have unit length."""
        length = np.sqrt(np.square(self.ratios[places]).sum())
        return float(self.weights[places].sum() / length + self.bias) if length else self.bias

    def score(self, places: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(places) + self.shift, -500, 500))))


def count_ratios(texts: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """For each place the logarithm of its share in good texts over that in bad ones, smoothed by one."""
    shares = []
    for label in (True, False):
        counts = 1.0 + np.bincount(np.concatenate([t for t, g in zip(texts, good) if g == label]), minlength=PLACES)
        shares.append(counts / counts.sum())
    return np.log(shares[0] / shares[1])


def fit_weights(texts: list[np.ndarray], good: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias of the least hinge loss plus squared weights, by dual coordinate descent."""
    weights, bias, duals = np.zeros(PLACES), 0.0, np.zeros(len(texts))
    values = [ratios[t] / (np.sqrt(np.square(ratios[t]).sum()) or 1.0) for t in texts]
    sizes = [float(v @ v) + 1 for v in values]
    signs = np.where(good, 1.0, -1.0)
    shuffled = np.random.default_rng(0)
    for _ in range(PASSES):
        most = 0.0
        for i in shuffled.permutation(len(texts)):
            slack = 1 - signs[i] * (weights[texts[i]] @ values[i] + bias)
            dual = min(COST, max(0.0, duals[i] + slack / sizes[i]))
            if change := dual - duals[i]:
                duals[i] = dual
                weights[texts[i]] += change * signs[i] * values[i]
                bias += change * signs[i]
                most = max(most, abs(change))
        if most < SETTLED:
            break
    return weights, bias


def probabilities(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that turns margins into shares of good texts."""
    n1, n0 = good.sum(), (~good).sum()
    target = np.where(good, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    columns, found = np.stack([margins, np.ones(len(margins))], axis=1), np.array([1.0, 0.0])
    for _ in range(50):
        share = 1 / (1 + np.exp(-np.clip(columns @ found, -500, 500)))
        bend = (columns * (share * (1 - share))[:, None]).T @ columns + 1e-3 * np.eye(2)
        step = np.linalg.solve(bend, columns.T @ (share - target) + 1e-3 * (found - [1.0, 0.0]))
        found = found - np.clip(step, -2, 2)
    return max(0.0, float(found[0])), float(found[1])


def fit(examples: DataFrame) -> Model:
    """A model of ``examples``, a bounded table with the columns ``id``, ``text`` and ``label``.

    Label 1 means good and 0 bad; rows with another label or none take no part.
    Without examples of both labels every text scores as the share of label 1
    among them, or a half if there are none.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = pa.array([indicators(t) for t in string_values(batch["text"])], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["label"], batch["apart"], places], names=["label", "apart", "places"])

    apart = F.pmod(F.xxhash64(F.lit("apart"), "id"), F.lit(KEPT_APART)) == 0
    known = examples.select(F.col("label").cast("int").alias("label"), apart.alias("apart"), "text").where("label IN (0, 1)")
    rows = known.mapInArrow(read, "label int, apart boolean, places array<int>").toArrow().sort_by([("label", "ascending"), ("apart", "ascending")])
    texts = [np.array(p, dtype=np.int64) for p in rows["places"].to_pylist()]
    good, later = rows["label"].to_numpy() == 1, rows["apart"].to_numpy()
    now = np.flatnonzero(~later)
    if len(np.unique(good[now])) < 2:
        share = (good.sum() + 0.5) / (len(good) + 1)
        return Model(np.zeros(PLACES), np.zeros(PLACES), 0.0, 0.0, float(np.log(share / (1 - share))))
    chosen = [texts[i] for i in now]
    ratios = count_ratios(chosen, good[now])
    weights, bias = fit_weights(chosen, good[now], ratios)
    model = Model(ratios, weights * ratios, bias)
    margins = np.array([model.margin(t) for t, x in zip(texts, later) if x])
    model.slope, model.shift = probabilities(margins, good[later])
    return model


def score_texts(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, score`` for every row of ``docs``; a higher score means that label 1 is likelier.

    Null and empty texts, and those without a word, score by the bias alone.
    Repeated rows and ids each keep their row. An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(**shared.value)
        for batch in batches:
            scores = [model.score(indicators(t)) for t in string_values(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["id", "score"])

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("score", T.DoubleType())])
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(score, schema).withColumnRenamed("id", id_col)


def labelled_examples(spark: SparkSession, root: str, most: int = 10_000) -> DataFrame:
    """About ``most`` of the documents with a quality label that are not held out, as ``id, text, label``."""
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~is_held_out("doc_id", 4, 2) & F.col("quality").isin(0, 1))
    chosen = bounded_sample(labels.select("doc_id", F.col("quality").alias("label")), "doc_id", most)
    docs = spark.read.parquet(f"{root}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    return docs.join(F.broadcast(chosen), docs["id"] == chosen["doc_id"]).select("id", "text", "label")


def document_quality(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """Quality of the whole ``documents`` table, learned from ``labels``; ``predicted`` is 1 from ``threshold`` on."""
    model = fit(labelled_examples(spark, root))
    scored = score_texts(spark.read.parquet(f"{root}/documents.parquet"), model)
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select("doc_id", is_held_out("doc_id", 4, 2).alias("held_out"), "score", predicted.alias("predicted"))
