"""Toxicity of texts by their nearest labelled examples.

Texts are compared by the exact cosine of their TF-IDF vectors. The terms are
those words and word beginnings whose presence depends most on the label, so
that inflected forms of a word count as one; their document frequencies cover
the whole corpus. Examples are indexed in blocks that keep the highest weight
of each term. A block is only opened while its bound can still beat the
nearest examples found, which leaves the result exact.

The nearest examples vote, the more so the nearer they are. How votes translate
into scores is learned from the examples themselves, each judged by the others:
of the texts that score 0.7, about 70 % have label 1.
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

#: Lengths of the word beginnings that are terms beside whole words (marked by a final space).
BEGINNINGS = range(3, 9)
#: Terms kept, and the least chi-squared value of a term's dependence on the label.
TERMS, LEAST_DEPENDENCE = 4000, 10.0
#: Examples in a block of the index, and nearest examples that vote.
BLOCK, NEAREST = 64, 20
#: Votes count by this power of the similarity. Texts like none of the examples vote with the weight ``DOUBT``.
NEARNESS, DOUBT = 4, 0.2
#: Terms counted at a time.
AT_ONCE = 400_000


def terms_of(word: str) -> list[str]:
    return [word + " ", *(word[:n] for n in BEGINNINGS if n <= len(word))]


def telling_terms(examples: DataFrame, most: int = TERMS) -> list[str]:
    """The terms on whose presence the label depends most, in alphabetical order.

    ``examples`` has the columns ``text`` and ``label`` (0 or 1).
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {0: Counter(), 1: Counter()}

        def flush() -> Iterator[pa.RecordBatch]:
            for label, found in seen.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([label] * len(found), pa.int32()), pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())],
                    names=["label", "term", "n"],
                )
                found.clear()

        for batch in batches:
            for text, label in zip(string_values(batch.column(0)), batch.column(1).to_pylist()):
                words = set(chain.from_iterable(word_lists(text or "")))
                seen[label].update(set(chain.from_iterable(map(terms_of, words))))
                if len(seen[0]) + len(seen[1]) > AT_ONCE:
                    yield from flush()
        yield from flush()

    sizes = {r.label: r.n for r in examples.groupBy("label").agg(F.count("*").alias("n")).collect()}
    n0, n1 = float(sizes.get(0, 0)), float(sizes.get(1, 0))
    if not n0 or not n1:
        return []
    texts = examples.select("text", F.col("label").cast("int").alias("label"))
    by_label = [F.sum(F.when(F.col("label") == y, F.col("n")).otherwise(0)).cast("double").alias(f"with{y}") for y in (0, 1)]
    counts = texts.mapInArrow(count, "label int, term string, n bigint").groupBy("term").agg(*by_label)
    with_term = F.col("with0") + F.col("with1")
    gap = F.col("with1") * (n0 - F.col("with0")) - F.col("with0") * (n1 - F.col("with1"))
    dependence = (n0 + n1) * gap * gap / (n0 * n1 * with_term * F.greatest(n0 + n1 - with_term, F.lit(0.5)))
    best = counts.where(dependence >= LEAST_DEPENDENCE).orderBy(dependence.desc(), "term").limit(most)
    return sorted(r.term for r in best.select("term").collect())


def term_counts(docs: DataFrame, terms: list[str], columns: list[str], text_col: str = "text") -> DataFrame:
    """``columns`` of ``docs`` with ``terms`` (positions in the list, ascending) and ``counts`` of each text."""
    kept = [F.col(c) for c in columns]
    schema = T.StructType(
        [docs.schema[c] for c in columns]
        + [T.StructField("terms", T.ArrayType(T.IntegerType())), T.StructField("counts", T.ArrayType(T.IntegerType()))]
    )
    position = {t: i for i, t in enumerate(terms)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(lambda word: tuple(position[t] for t in terms_of(word) if t in position))
        for batch in batches:
            found = []
            for text in string_values(batch.column(len(columns))):
                total = Counter()
                for words in word_lists(text or ""):
                    total.update(chain.from_iterable(filter(None, table.look_up(words))))
                found.append(sorted(total.items()))
            arrays = [pa.array([[x[i] for x in f] for f in found], pa.list_(pa.int32())) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *arrays], names=schema.names)

    return docs.select(*kept, F.col(text_col).alias("_text")).mapInArrow(count, schema)


@dataclass
class Index:
    """Labelled examples in blocks.

    ``highest[t, b]`` bounds the weight of term t in block b; ``weights[row[t, b]]``
    holds the weights themselves, one for each example of the block.
    """

    idf: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    highest: np.ndarray
    row: np.ndarray
    weights: np.ndarray
    base_rate: float
    #: Shares of label 1 at some votes, both ascending.
    curve: tuple[np.ndarray, np.ndarray] = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def vector(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Unit-length TF-IDF weights of a text's terms."""
        weights = (1 + np.log(counts)) * self.idf[terms]
        return weights / np.sqrt(weights @ weights)

    def nearest(self, terms: np.ndarray, counts: np.ndarray, k: int = NEAREST) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the ``k`` nearest examples, nearest first, ties to the first example."""
        if not len(terms) or not len(self.ids):
            return np.empty(0, np.int64), np.empty(0)
        query = self.vector(terms, counts)
        bounds = query @ self.highest[terms]
        order = np.argsort(-bounds, kind="stable")
        order = order[bounds[order] > 0]
        at, cosines, opened, step = np.empty(0, np.int64), np.empty(0), 0, 2
        while opened < len(order) and (len(at) < k or bounds[order[opened]] >= cosines[-1] - 1e-9):
            blocks = order[opened : opened + step]
            more = np.einsum("t,tbe->be", query, self.weights[self.row[np.ix_(terms, blocks)]])
            places = (blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel()
            at, cosines = np.append(at, places), np.append(cosines, more.ravel())
            best = np.lexsort((at, -np.round(cosines, 12)))[:k]
            at, cosines, opened, step = at[best], cosines[best], opened + step, 8
        real = (cosines > 0) & (at < len(self.ids))
        return at[real], cosines[real]

    def vote(self, at: np.ndarray, cosines: np.ndarray) -> float:
        """Share of the label 1 among the neighbours, weighted by similarity."""
        weights = cosines**NEARNESS
        return float((weights @ self.labels[at] + DOUBT * self.base_rate) / (weights.sum() + DOUBT))

    def score(self, at: np.ndarray, cosines: np.ndarray) -> float:
        """The votes as a probability; without neighbours, the share of label 1 among texts like none."""
        if not len(at):
            return self.base_rate
        vote = self.vote(at, cosines)
        # A little of the vote itself keeps texts apart where the curve is flat.
        return float(0.999 * np.interp(vote, *self.curve) + 0.001 * vote)


def rising_curve(votes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising step curve that fits the labels best, as the mean vote and share of each step.

    Neighbouring steps are merged while they fall. A step of few examples leans a
    little to the middle.
    """
    steps: list[list[float]] = []  # votes, labels and number of examples
    for vote, label in sorted(zip(votes.tolist(), labels.tolist())):
        steps.append([vote, label, 1])
        while len(steps) > 1 and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]:
            last = steps.pop()
            steps[-1] = [x + y for x, y in zip(steps[-1], last)]
    total = np.array(steps)
    return total[:, 0] / total[:, 2], np.maximum.accumulate((total[:, 1] + 0.1) / (total[:, 2] + 0.2))


def build_index(examples: DataFrame, frequency: dict[int, int], docs: int, terms: int) -> Index:
    """An index of ``examples`` (``id, label, terms, counts``), a bounded table, given each term's document frequency."""
    rows = examples.collect()
    idf = np.log((docs + 1) / (np.array([frequency.get(t, 0) for t in range(terms)]) + 1)) + 0.1
    silent = [r.label for r in rows if not r.terms]
    # Examples with the same strongest term, and the same label, lie together: this keeps the blocks' bounds low.
    rows = [r for r in rows if r.terms]
    strongest = [max(zip(r.terms, r.counts), key=lambda x: (1 + np.log(x[1])) * idf[x[0]])[0] for r in rows]
    rows = [r for _, r in sorted(zip(strongest, rows), key=lambda x: (x[1].label, x[0], str(x[1].id)))]
    blocks = -(-len(rows) // BLOCK)
    row, weights = np.zeros((terms, blocks), dtype=np.int32), [np.zeros(BLOCK, dtype=np.float32)]
    index = Index(idf, np.array([r.id for r in rows]), np.array([r.label for r in rows], dtype=float), np.zeros((terms, blocks)), row, np.zeros(0), (sum(silent) + 0.5) / (len(silent) + 10))
    for i, r in enumerate(rows):
        for t, w in zip(r.terms, index.vector(np.array(r.terms), np.array(r.counts))):
            if not row[t, i // BLOCK]:
                row[t, i // BLOCK] = len(weights)
                weights.append(np.zeros(BLOCK, dtype=np.float32))
            weights[row[t, i // BLOCK]][i % BLOCK] = w
    index.weights = np.array(weights)
    index.highest = index.weights.max(axis=1)[row].astype(float)
    return index


def score_texts(docs: DataFrame, examples: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, score, evidence`` for every row of ``docs``.

    ``examples`` is a bounded table with the columns ``id``, ``text`` and
    ``label`` (0 or 1; rows with another label or none take no part). ``score``
    lies between 0 and 1 and rises with the likelihood of label 1.
    ``evidence`` lists the three nearest examples: ``id, label, similarity``.
    Texts that share no term with an example, null and empty ones included, get
    the share of label 1 among examples without terms, and no evidence. Without
    examples of both labels every text is such a text.
    """
    known = examples.select("id", "text", F.col("label").cast("int").alias("label")).where("label IN (0, 1)")
    terms = telling_terms(known)
    found = term_counts(docs, terms, [id_col], text_col).checkpoint()
    frequency = {r.term: r.n for r in found.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).collect()}
    counted = term_counts(known, terms, ["id", "label"]).checkpoint()
    index = build_index(counted, frequency, found.count(), len(terms))
    shared = docs.sparkSession.sparkContext.broadcast(vars(index))

    def vote_of_others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index(**shared.value)
        for batch in batches:
            votes = []
            for name, row_terms, counts in zip(*(batch[c].to_pylist() for c in ("id", "terms", "counts"))):
                at, cosines = index.nearest(np.array(row_terms, dtype=np.int64), np.array(counts), NEAREST + 1)
                others = np.flatnonzero(index.ids[at] != name)[:NEAREST]
                votes.append(index.vote(at[others], cosines[others]))
            yield pa.RecordBatch.from_arrays([pa.array(votes, pa.float64()), batch["label"]], names=["vote", "label"])

    judged = counted.where(F.size("terms") > 0).mapInArrow(vote_of_others, "vote double, label int").toArrow()
    curve = rising_curve(judged["vote"].to_numpy(), judged["label"].to_numpy()) if len(judged) else index.curve

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index(**shared.value | {"curve": curve})
        for batch in batches:
            scores, evidence = [], []
            for row_terms, counts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                at, cosines = index.nearest(np.array(row_terms, dtype=np.int64), np.array(counts))
                scores.append(index.score(at, cosines))
                evidence.append([{"id": index.ids[i].item(), "label": int(index.labels[i]), "similarity": float(c)} for i, c in zip(at[:3], cosines[:3])])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array(evidence, evidence_type)], names=schema.names
            )

    neighbour = T.StructType([T.StructField("id", T.LongType()), T.StructField("label", T.IntegerType()), T.StructField("similarity", T.DoubleType())])
    evidence_type = pa.list_(pa.struct([("id", pa.int64()), ("label", pa.int32()), ("similarity", pa.float64())]))
    schema = T.StructType([docs.schema[id_col], T.StructField("score", T.DoubleType()), T.StructField("evidence", T.ArrayType(neighbour))])
    return found.select(id_col, "terms", "counts").mapInArrow(score, schema)


def labelled_examples(spark: SparkSession, root: str, most: int = 8000) -> DataFrame:
    """About ``most`` of the documents with a toxicity label that are not held out, as ``id, text, label``."""
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~is_held_out("doc_id") & F.col("toxic").isin(0, 1))
    chosen = bounded_sample(labels.select("doc_id", F.col("toxic").alias("label")), "doc_id", most)
    docs = spark.read.parquet(f"{root}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    return docs.join(F.broadcast(chosen), docs["id"] == chosen["doc_id"]).select("id", "text", "label")


def document_toxicity(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of the whole ``documents`` table, learned from ``labels``; ``predicted`` is 1 from ``threshold`` on."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return score_texts(docs, labelled_examples(spark, root)).select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "evidence"
    )
