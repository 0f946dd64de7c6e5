"""Seeded, partition-independent sampling: caps, class balancing and splits.

Rows are chosen by a seeded hash of their content, so the same seed picks the
same rows however the input is partitioned. Identical rows are first folded
into one ``(label, text, copies)`` row. That keeps a text repeated across a
third of the corpus from landing in one task: it becomes one row with a large
count. Choosing then works on the folded rows:

1. each folded row gets a 64-bit hash; its top ``BUCKET_BITS`` bits name a
   hash bucket;
2. copies are summed per ``(label, bucket)``, a table of at most
   ``2^BUCKET_BITS`` rows per class, and a running sum over buckets finds the
   bucket where each class reaches its quota;
3. buckets below that one are kept whole, buckets above it dropped, and only
   the folded rows of the cut-off bucket are ranked by ``(hash, text)`` to take
   the last few copies.

No step orders a whole class, and the ranked set is one bucket of distinct
texts. Kept copies are expanded back into rows in chunks of ``CHUNK`` that are
spread over tasks, and each row carries its copy number, so later splits can
send copies of one text to different sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 12
CHUNK = 4096

# Salts that keep the hash used for choosing rows apart from the one used for
# splitting them; with one hash, the rows kept from the larger class would
# nearly all fall on one side of the split.
CHOOSE_SALT = 0x5EED
SPLIT_SALT = 0x5917


def fold_copies(examples: DataFrame, text: str = "tweet", label: str = "label") -> DataFrame:
    """``label, text, copies``: identical rows folded into one, combined map-side."""
    return examples.groupBy(label, text).agg(F.count(F.lit(1)).alias("copies"))


def class_sizes(examples: DataFrame, label: str = "label") -> dict[int, int]:
    """Rows per class (a handful of numbers to the driver); no text is shuffled for it."""
    return {r[label]: int(r["n"]) for r in examples.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def take_per_class(
    folded: DataFrame,
    quota: int,
    seed: int = 42,
    text: str = "tweet",
    label: str = "label",
    partitions: int | None = None,
) -> DataFrame:
    """Exactly ``min(quota, class size)`` rows of every class, as ``label, text, copy``.

    ``partitions`` sets how many partitions the chosen rows are spread over.
    """
    h = F.xxhash64(F.lit(seed), F.lit(CHOOSE_SALT), F.col(label), F.col(text))
    hashed = folded.select(
        label, text, "copies", h.alias("_h"), F.shiftrightunsigned(h, 64 - BUCKET_BITS).alias("_b")
    )
    per_bucket = hashed.groupBy(label, "_b").agg(F.sum("copies").alias("_n"))
    upto = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    plan = (
        per_bucket.withColumn("_cum", F.sum("_n").over(upto))
        .withColumn("_before", F.col("_cum") - F.col("_n"))
        .where(F.col("_before") < F.lit(quota))
        .select(label, "_b", F.when(F.col("_cum") <= F.lit(quota), F.lit(None)).otherwise(F.lit(quota) - F.col("_before")).alias("_rest"))
    )
    # ``plan`` lists, per class, the buckets that contribute: ``_rest`` is null
    # for a bucket kept whole, else the copies still needed from it. It has at
    # most 2^BUCKET_BITS rows per class, so it is broadcast.
    chosen = hashed.join(F.broadcast(plan), [label, "_b"])
    within = Window.partitionBy(label, "_b").orderBy("_h", text).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = chosen.where(F.col("_rest").isNull()).select(label, text, F.col("copies").alias("_take"))
    edge = (
        chosen.where(F.col("_rest").isNotNull())
        .withColumn("_run", F.sum("copies").over(within))
        .select(
            label,
            text,
            F.least(F.col("copies"), F.greatest(F.lit(0), F.col("_rest") - (F.col("_run") - F.col("copies")))).alias("_take"),
        )
        .where(F.col("_take") > 0)
    )
    return expand_copies(whole.unionByName(edge), "_take", text, label, partitions)


def expand_copies(
    df: DataFrame, count: str, text: str = "tweet", label: str = "label", partitions: int | None = None
) -> DataFrame:
    """One row per copy (``copy`` = 1..count), generated in chunks spread over tasks."""
    chunks = df.select(
        label, text, count, F.explode(F.sequence(F.lit(0), F.floor((F.col(count) - 1) / CHUNK))).alias("_chunk")
    )
    chunks = chunks.repartition(partitions, label, text, "_chunk") if partitions else chunks.repartition(label, text, "_chunk")
    first = F.col("_chunk") * CHUNK + 1
    last = F.least(F.col(count), (F.col("_chunk") + 1) * CHUNK)
    return chunks.select(label, text, F.explode(F.sequence(first, last)).alias("copy"))


def balance_classes(
    examples: DataFrame,
    seed: int = 42,
    limit: int = 0,
    text: str = "tweet",
    label: str = "label",
    labels=(0, 1),
    rows_per_partition: int = 200_000,
) -> tuple[DataFrame, dict[int, int], int]:
    """Cut every class to the smallest class size (after an optional per-class cap).

    Returns the chosen rows (``label, text, copy``), the class sizes and the
    number kept per class. A missing or empty class leaves nothing. The
    result is spread over one partition per ``rows_per_partition`` rows: the
    output size is known exactly here, and iterative training over it pays a
    task per partition on every pass.
    """
    sizes = class_sizes(examples, label)
    counts = {v: sizes.get(v, 0) for v in labels}
    quota = min(counts.values())
    if limit:
        quota = min(quota, limit)
    partitions = max(1, -(-quota * len(labels) // rows_per_partition))
    return take_per_class(fold_copies(examples, text, label), quota, seed, text, label, partitions), counts, quota


def split_side(seed: int, train: float, *cols: str):
    """``train`` or ``test`` by a seeded hash of ``cols``; about ``train`` of rows go to training."""
    u = F.pmod(F.xxhash64(F.lit(seed), F.lit(SPLIT_SALT), *[F.col(c) for c in cols]), F.lit(1 << 30)) / float(1 << 30)
    return F.when(u < F.lit(train), F.lit("train")).otherwise(F.lit("test"))


def train_test_split(
    corpus: DataFrame, train: float = 0.75, seed: int = 42, key: tuple[str, ...] = ("label", "tweet", "copy")
) -> DataFrame:
    """Add ``side``: a seeded, unstratified split on ``key``, the same on any partitioning."""
    return corpus.withColumn("side", split_side(seed, train, *key))
