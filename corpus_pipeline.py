"""Training corpus from raw documents, stage by stage.

Each stage takes the documents that the one before it kept and returns them
with the same columns; the last one returns packed token sequences. ``run``
writes every stage as Parquet in the shared folder and reads it again, so a
failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.llm import disclosure, mixing, packing, simhash, toxicity
from postsift.sources.workspace import fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below 0.7, each judged by its own text."""
    key = F.xxhash64("doc_id", "text")
    scored = toxicity.score_texts(docs.select(key.alias("key"), "text"), toxicity.labelled_examples(spark, sf_dir), "key")
    toxic = scored.where(F.col("score") >= 0.7).select(F.col("key").alias("_toxic_key")).distinct()
    return docs.join(toxic, key == F.col("_toxic_key"), "left_anti")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data, and terms that reveal it, replaced by their kinds."""
    return disclosure.sanitise(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A mix of the sources by their target weights, half as many words again."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of 2048 tokens."""
    return packing.pack(docs, packing.read_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("personal data", hide_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
