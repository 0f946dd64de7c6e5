"""Sources mixed to target weights.

A source is a random permutation of its documents, by a hash of their ids, cut
into blocks by the first bits of that hash. Its target is met by whole copies
of the source and then by the first words of the permutation, so the words
taken meet the target exactly. Only sums of blocks decide where the cut falls;
single documents are ranked in a 65536th part of a source at most.

The drawn blocks of all sources are dealt to output shards down a binary tree:
each node sends a random half of its blocks to either side, which makes the
sources' quotas of a node a multivariate hypergeometric draw from those of its
parent. One random order of all blocks serves every level: a node is a run of
it, cut in the middle. The tree needs the blocks' names only, at most 3 * 256
for a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postsift.llm.joins import broadcast_if_small

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def ranked(table: DataFrame, *order: Column) -> DataFrame:
    """``table`` with the ``rank`` of each row in ``order``, from 1, and the ``total`` of rows.

    ``order`` must leave no ties. Rows are ranked within ranges of it, one for
    each partition, so no task meets all of them; only the sizes of the ranges
    are summed in one place.
    """
    ranges = table.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    offsets = (
        ranges.groupBy("_range")
        .agg(F.count("*").alias("_rows"))
        .select("_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"), F.sum("_rows").over(everything).alias("total"))
    )
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranges.join(F.broadcast(offsets), "_range").withColumn("rank", F.col("_before") + inside).drop("_range", "_before")


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``source, source_size, target`` for the sources of ``sizes`` (``source, size``).

    ``source`` is a struct of the ``name``, so that joins match a null name too.
    Targets add up to ``share`` times all sizes and are in proportion to the
    weights, but none exceeds ``most`` times its source; what that leaves goes
    to the others by weight. ``share`` must not exceed ``most``.

    The words per weight are found by sums over all sources: each one counts the
    sources that the last level fills as full, and raises the level for the rest.
    """
    if share > most:
        raise ValueError("share must not exceed most")
    named = ranked(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), F.asc_nulls_last("source.name"))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("rank") - 1) % len(weights) + 1).cast("int"))
    sources = named.select("source", "source_size", weight.alias("weight")).checkpoint()
    cap, level = F.col("source_size") * F.lit(float(most)), 0.0
    while True:
        full = cap < F.col("weight") * F.lit(level)
        sums = sources.agg(
            F.sum("source_size").alias("size"),
            F.sum(F.when(full, F.col("source_size")).otherwise(0)).alias("full"),
            F.sum(F.when(~full, F.col("weight"))).alias("open"),
        ).first()
        higher = (share * sums.size - most * sums.full) / sums.open if sums.open else level
        if higher <= level:
            break
        level = higher
    return sources.select("source", "source_size", F.least(cap, F.col("weight") * F.lit(level)).alias("target"))


def _find_cut(cells: DataFrame, digit: str) -> DataFrame:
    """The cell of each source in which its ``need`` is met: ``source, digit, rest``."""
    before = F.sum("words").over(Window.partitionBy("source").orderBy(digit)) - F.col("words")
    reached = F.when(F.col("before") < F.col("need"), F.struct(digit, (F.col("need") - F.col("before")).alias("rest")))
    nothing = F.struct(F.min(digit).alias(digit), F.lit(0).cast("long").alias("rest"))
    cut = F.coalesce(F.max(reached), nothing)
    return cells.withColumn("before", before).groupBy("source").agg(cut.alias("cut")).select("source", F.col(f"cut.{digit}"), "cut.rest")


def _shards(blocks: DataFrame, levels: int, seed: int) -> DataFrame:
    """``source, block, shards``: the shard of each drawn copy of a block, down the splitting tree."""
    drawn = blocks.select("source", "block", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    shuffled = drawn.withColumn("key", F.xxhash64(F.lit(seed), "source", "block", "copy"))
    dealt = ranked(shuffled, F.col("key"), F.col("source"), F.col("block"), F.col("copy")).withColumn("node", F.lit(0))
    for _ in range(levels):
        half = F.floor(F.col("total") / 2)
        right = F.col("rank") > half
        dealt = dealt.select(
            "source",
            "block",
            "copy",
            (2 * F.col("node") + right.cast("int")).alias("node"),
            F.when(right, F.col("rank") - half).otherwise(F.col("rank")).alias("rank"),
            F.when(right, F.col("total") - half).otherwise(half).alias("total"),
        )
    ordered = F.array_sort(F.collect_list(F.struct("copy", "node")))
    return dealt.groupBy("source", "block").agg(ordered.alias("shards")).withColumn("shards", F.col("shards.node"))


def draw(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    share: float = 1.5,
    most: float = 2.0,
    shards: int = 16,
    seed: int = 42,
) -> DataFrame:
    """``docs`` with a struct ``_draw``: ``size, source_size, target, taken, shards``.

    ``taken`` counts the words that the mix takes of a document, repeats
    included: whole copies, and for one document of a source a part. ``shards``
    names the output shard of each copy, the part last. Null texts have no
    words, and null is a source like any other. Rows that repeat an id are
    documents of their own, next to each other in the permutation. An empty
    table gives an empty result. Runs with the same seed agree.
    """
    levels = max(0, shards - 1).bit_length()
    hashed = F.xxhash64(F.lit(seed), F.col(id_col).cast("string"))
    digit = lambda i: F.shiftrightunsigned(hashed, 64 - 8 * i).bitwiseAND(255).cast("int")
    sizes = docs.select(
        F.struct(F.col(source_col).alias("name")).alias("source"),
        digit(1).alias("block"),
        digit(2).alias("part"),
        word_count(F.col(text_col)).alias("size"),
    )
    cells = sizes.groupBy("source", "block", "part").agg(F.sum("size").alias("words")).checkpoint()
    whole = F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0)
    plan = (
        source_targets(cells.withColumnRenamed("words", "size"), share, most)
        .withColumn("whole", whole.cast("long"))
        .withColumn("need", F.round("target").cast("long") - F.col("whole") * F.col("source_size"))
        .checkpoint()
    )
    blocks = cells.groupBy("source", "block").agg(F.sum("words").alias("words"))
    first = _find_cut(blocks.join(plan.select("source", "need"), "source"), "block")
    second = _find_cut(cells.join(first.withColumnRenamed("rest", "need"), ["source", "block"]), "part")
    cut = first.drop("rest").join(second, "source").withColumnsRenamed({"block": "cut_block", "part": "cut_part"})
    plan = plan.drop("need").join(cut, "source").checkpoint()
    copies = F.col("whole") + (F.col("block") <= F.col("cut_block")).cast("int")
    listed = blocks.join(plan, "source").withColumn("copies", copies)
    dealt = _shards(listed.where("copies > 0"), levels, seed)
    table = listed.join(dealt, ["source", "block"], "left")
    steps = table.select(
        F.struct("source.name", "block").alias("_key"),
        F.struct("source_size", "target", "whole", "cut_block", "cut_part", "rest", "shards").alias("_plan"),
    )

    keyed = docs.withColumn("_key", F.struct(F.col(source_col).alias("name"), digit(1).alias("block")))
    joined = keyed.join(broadcast_if_small(steps.checkpoint()), "_key")
    at, end = F.struct(F.col("_key.block").alias("b"), digit(2).alias("p")), F.struct(F.col("_plan.cut_block").alias("b"), F.col("_plan.cut_part").alias("p"))
    placed = joined.withColumn("_size", word_count(F.col(text_col))).withColumn("_side", F.when(at < end, -1).when(at == end, 0).otherwise(1))
    order = Window.partitionBy(F.col("_key")).orderBy(hashed, F.col(id_col), "_size").rowsBetween(Window.unboundedPreceding, 0)
    before = F.sum("_size").over(order) - F.col("_size")
    cut_rows = placed.where("_side = 0").withColumn("_more", F.greatest(F.lit(0), F.least(F.col("_size"), F.col("_plan.rest") - before)))
    other_rows = placed.where("_side != 0").withColumn("_more", F.when(F.col("_side") < 0, F.col("_size")).otherwise(0))
    taken = F.col("_plan.whole") * F.col("_size") + F.col("_more")
    pieces = (F.col("_plan.whole") + (F.col("_more") > 0).cast("int")).cast("int")
    drawn = F.struct(
        F.col("_size").alias("size"),
        F.col("_plan.source_size").alias("source_size"),
        F.col("_plan.target").alias("target"),
        taken.alias("taken"),
        F.slice(F.coalesce("_plan.shards", F.array().cast("array<int>")), F.lit(1), pieces).alias("shards"),
    )
    return other_rows.unionByName(cut_rows).select(*(F.col(f"`{c}`") for c in docs.columns), drawn.alias("_draw"))


def mix(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The mixed documents themselves, a row for each copy, with the columns of ``docs``.

    Every row is sent to a partition of its own choice, copies of a text too,
    and lies there by shard, shuffled. A document of which only a part is taken
    keeps its first words. Documents without words are left out. Takes the
    options of ``draw``.
    """
    drawn = draw(docs, text_col=text_col, **options)
    size, taken = F.col("_draw.size"), F.col("_draw.taken")
    place = F.posexplode("_draw.shards").alias("_copy", "_shard")
    copies = drawn.where(taken > 0).select("*", place)
    left = taken - F.col("_copy") * size
    words = F.slice(F.regexp_extract_all(text_col, F.lit(WORD), F.lit(0)), 1, left.cast("int"))
    mixed = copies.withColumn(text_col, F.when(left < size, F.array_join(words, " ")).otherwise(F.col(text_col)))
    own = F.xxhash64("_copy", options.get("id_col", "doc_id"), text_col)
    spread = mixed.withColumn("_own", own).repartition("_shard", "_own").sortWithinPartitions("_shard", "_own")
    return spread.select(*(F.col(f"`{c}`") for c in docs.columns))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of half as many words again takes of each row of the whole ``documents`` table."""
    return draw(spark.read.parquet(f"{root}/documents.parquet")).select("doc_id", "_draw.*")
