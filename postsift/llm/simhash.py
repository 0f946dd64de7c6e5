"""Near-duplicate documents by 64-bit similarity fingerprints.

A document's fingerprint has a bit set where more than half of its word
shingles' hashes have it set, so documents that share most shingles differ in
few bits. Two documents are linked when their fingerprints differ in at most
``max_bits`` bits.

Linked pairs are found by the pigeonhole principle: of ``max_bits + k`` blocks
of bits, two close fingerprints agree on at least ``k``. Every fingerprint is
filed under each choice of ``k`` blocks, fingerprints filed together are
joined, and the join keeps pairs within the distance. Only distinct
fingerprints take part, so copies of one text cost one row, and a fingerprint
has at most 2080 others within two bits, however large its group is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postsift.llm.arrow import utf8_values
from postsift.operators.components import connected_components

SEED = 42
#: Shingles whose bits are counted at once; bounds memory on very long texts.
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Fingerprint of one UTF-8 text, as an unsigned 64-bit integer.

    Letters A-Z are lower-cased; words are separated by ASCII white space. A
    text with fewer words than a shingle has one shingle, all its words; a null
    text or one without words has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, size: end + 1 + size))
    starts = [0, *(end + 1 for end in ends[:-1])]
    shingles = list(zip(starts, ends[shingle_words - 1 :])) or [(0, len(joined))]
    digest = xxhash.xxh64_digest
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(shingles), SHINGLES_AT_ONCE):
        hashes = b"".join([digest(joined[a:b], SEED) for a, b in shingles[at : at + SHINGLES_AT_ONCE]])
        bits = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(shingles)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``id, bits`` for every row of ``docs``; ``bits`` is the fingerprint as a signed bigint."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in utf8_values(batch.column(1))], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["id", "bits"])

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("bits", T.LongType())])
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(of_batches, schema)


def close_pairs(prints: DataFrame, max_bits: int = 2, blocks: int = 6) -> DataFrame:
    """Pairs ``a, b`` of distinct fingerprints that differ in 1 to ``max_bits`` bits.

    ``prints`` holds each fingerprint once, in ``bits``. ``blocks`` must exceed
    ``max_bits``; more blocks make longer keys, fewer chance meetings and more
    rows to shuffle.
    """
    if blocks <= max_bits:
        raise ValueError("blocks must exceed max_bits")
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = []
    for left_out in combinations(range(blocks), max_bits):
        mask = (1 << 64) - 1
        for i in left_out:
            mask &= ~(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i])
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    filed = prints.select(
        "bits",
        F.explode(
            F.array(*(F.struct(F.lit(i).alias("choice"), F.col("bits").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(masks)))
        ).alias("block"),
    ).select("bits", "block.choice", "block.key")
    left, right = filed.alias("l"), filed.alias("r")
    return (
        left.join(right, ["choice", "key"])
        .where(F.col("l.bits") < F.col("r.bits"))
        .where(F.bit_count(F.col("l.bits").bitwiseXOR(F.col("r.bits"))) <= max_bits)
        .select(F.col("l.bits").alias("a"), F.col("r.bits").alias("b"))
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Fingerprint and group of every document.

    Returns one row per row of ``docs``: the id, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest id that links lead to, its own
    included. Null, empty and white-space texts all have fingerprint zero and
    are linked with each other. A null id stays null and never names a group
    that has another id. An empty table gives an empty result.
    """
    found = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    smallest = found.groupBy("bits").agg(F.min("id").alias("first_id"))
    groups = connected_components(close_pairs(smallest.select("bits"), max_bits))
    rooted = smallest.join(groups.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "component", F.coalesce("component", "bits")
    )
    named = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_print = rooted.join(named, "component").select("bits", "component_id")
    return found.join(of_print, "bits").select(
        F.col("id").alias(id_col),
        F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """``docs`` with one row of each group: the one with the smallest id.

    Columns stay as they are. Rows without an id come after all others. Rows
    that repeat an id are told apart by their values, and of rows that are equal
    throughout one stays.
    """
    values = F.xxhash64(*(F.col(f.name) for f in docs.schema if "map<" not in f.dataType.simpleString()))
    key = F.struct(F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("id"), values.alias("values"))
    groups = near_duplicates(docs.select(key.alias("key"), F.col(text_col).alias("text")), "key", "text", shingle_words, max_bits)
    first = groups.where(F.col("key").eqNullSafe(F.col("component_id"))).select("key.*").distinct()
    # Equal rows are folded before they are shuffled, so many of them make no large task.
    rows = docs.select(key.alias("key"), F.struct("*").alias("row")).select("key.*", "row").groupBy("missing", "id", "values").agg(F.first("row").alias("row"))
    kept = rows["id"].eqNullSafe(first["id"]) & (rows["missing"] == first["missing"]) & (rows["values"] == first["values"])
    return rows.join(first, kept, "left_semi").select("row.*")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table: three-word shingles, two bits."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
