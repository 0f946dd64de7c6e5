"""Personal data in texts, and the terms that give it away.

E-mail addresses, IP addresses, payment card and telephone numbers are found
by their form. Each distinct value is a protected entity. Words that share a
text with an entity are judged by how strongly they reveal it: by the share of
the word's texts that also hold the entity, and by how much of the information
that singles the entity out the word provides. A word that mostly appears with
one entity, in several different texts, identifies it even after its value is
removed, so it is a finding of its own. For an entity that many texts hold
anyway, the word must go with it more closely.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.llm.joins import broadcast_if_small

# Possessive quantifiers keep the searches linear in very long runs of digits or
# letters; where a run fails at its start it fails everywhere, so it is tried once.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")
#: Different texts that a word must share with an entity, and the least share of the word's texts they make up.
LEAST_TEXTS, DISCLOSURE = 3, 0.5
#: Least part of an entity's information that a word must provide.
INFORMATION = 0.75
#: Elements that are accumulated at a time.
RUN = 256
WORD_GAP = r"[^\p{L}]+"


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _runs(values: Column) -> Column:
    """A non-empty array in parts of ``RUN`` elements."""
    starts = F.sequence(F.lit(1), F.size(values), F.lit(RUN))
    return F.transform(starts, lambda i: F.slice(values, i, F.lit(RUN)))


def _accumulated(numbers: Column, add: Callable[[Column, Column], Column]) -> Column:
    """The running total of a non-empty array by ``add``, from 0 on.

    Appending copies an array, so this happens in short runs, whose totals are
    then passed on: the time hardly grows faster than the array.
    """
    running = lambda xs: F.aggregate(xs, F.array(F.lit(0)), lambda done, x: F.array_append(done, add(F.element_at(done, -1), x)))

    def joined(runs: Column) -> Column:
        before = running(F.transform(runs, lambda run: F.element_at(run, -1)))
        each = F.zip_with(runs, F.slice(before, F.lit(1), F.size(runs)), lambda run, b: F.transform(F.slice(run, 2, RUN), lambda x: add(x, b)))
        return F.flatten(each)

    return _with(F.transform(_runs(numbers), running), joined)


def matches(text: Column, pattern: Column) -> Column:
    """All matches from left to right: an array of structs ``start, end, value``, in characters, end exclusive."""
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    found, gaps = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1)
    # The text behind the last match has no value beside it.
    steps = F.filter(
        F.zip_with(gaps, found, lambda gap, value: F.struct(F.length(gap).alias("gap"), F.length(value).alias("size"), value.alias("value"))),
        lambda x: x["value"].isNotNull(),
    )

    def placed(steps: Column) -> Column:
        ends = _accumulated(F.transform(steps, lambda x: x["gap"] + x["size"]), lambda a, b: a + b)
        return F.zip_with(steps, ends, lambda x, end: F.struct((end - x["size"]).alias("start"), end.alias("end"), x["value"].alias("value")))

    return F.when(F.regexp_like(text, pattern), _with(steps, placed)).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """The check of payment card numbers: from the right, every second digit counts double, less 9 from 10 on."""

    def value(i: Column) -> Column:
        digit = F.ascii(F.substring(digits, -i, F.lit(1))) - 48
        return F.when(i % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    return F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), value), F.lit(0), lambda a, b: a + b) % 10 == 0


def _is_ip(value: Column) -> Column:
    number = lambda part: F.regexp_replace(part, "^0+", "")
    return F.forall(F.split(value, r"\."), lambda part: (F.length(number(part)) < 3) | number(part).rlike("^(1..|2[0-4].|25[0-5])$"))


def _is_card(value: Column) -> Column:
    return F.when(F.length(_digits(value)).between(13, 19), _passes_luhn(_digits(value))).otherwise(False)


def _is_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(9, 15)


def _named(found: Column, kind: str) -> Column:
    return F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value")))


def base_spans(text: Column) -> Column:
    """Personal data by form: an array of structs ``kind, start, end, value``, by kind, then place."""
    valid = lambda pattern, test: F.filter(matches(text, F.lit(pattern)), lambda m: test(m["value"]))
    return F.concat(
        _named(matches(text, F.lit(EMAIL)), "email"),
        _named(valid(IP, _is_ip), "ip"),
        _named(valid(CARD, _is_card), "card"),
        _named(valid(PHONE, _is_phone), "phone"),
    )


def revealing_terms(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The words that reveal an entity, with the documents they are in: ``text_key, term``.

    ``text_key`` is the XXH64 of the text. Copies of a text count once. Letters
    inside an address are no words.
    """
    text = F.col("text")
    keyed = docs.select(F.col(text_col).alias("text")).where(text.isNotNull()).select(F.xxhash64("text").alias("text_key"), "text")
    plain = F.when(text.contains("@"), F.regexp_replace(text, EMAIL, " ")).otherwise(text)
    lower = F.lower(F.translate(plain, "İ", "i"))  # on its own, İ would become two characters
    words = lambda rows, *others: rows.select("text_key", *others, F.explode(F.array_distinct(F.split(lower, WORD_GAP))).alias("term")).where(F.length("term") >= 2)
    mentions = (
        keyed.withColumn("spans", base_spans(text))
        .where(F.size("spans") > 0)
        .select("text_key", F.explode("spans").alias("s"))
        .select("text_key", F.xxhash64("s.kind", "s.value").alias("entity"))
        .distinct()
        .checkpoint()
    )
    # Only entities in enough texts can be revealed, and only words that are mostly in texts with such entities can reveal one.
    repeated = mentions.groupBy("entity").agg(F.count("*").alias("mentioned")).where(F.col("mentioned") >= LEAST_TEXTS).checkpoint()
    texts = keyed.agg(F.approx_count_distinct("text_key")).first()[0]
    entities = mentions.join(broadcast_if_small(repeated.select("entity")), "entity").groupBy("text_key").agg(F.collect_list("entity").alias("entities")).checkpoint()
    entities = broadcast_if_small(entities)
    once = lambda rows: rows.groupBy("text_key").agg(F.first("text").alias("text"))
    marked = once(keyed).join(entities.select("text_key", F.lit(1).alias("mentions")), "text_key", "left")
    frequency = words(marked, "mentions").groupBy("term").agg(F.count("*").alias("texts"), F.count("mentions").alias("shared"))
    candidates = frequency.where((F.col("shared") >= LEAST_TEXTS) & (F.col("shared") >= DISCLOSURE * F.col("texts"))).select("term", "texts").checkpoint()
    pairs = (
        words(once(keyed.join(entities.select("text_key"), "text_key", "left_semi")))
        .join(broadcast_if_small(candidates), "term")
        .join(entities, "text_key")
        .select("term", "texts", F.explode("entities").alias("entity"))
    )
    together = pairs.groupBy("entity", "term", "texts").agg(F.count("*").alias("shared"))
    likely = together.where((F.col("shared") >= LEAST_TEXTS) & (F.col("shared") >= DISCLOSURE * F.col("texts")))
    # Without the word, an entity takes -log(share of all texts) to single out; with it, -log(share of the word's texts).
    alone, given = F.log(F.least(F.col("mentioned") / texts, F.lit(1.0))), F.log(F.col("shared") / F.col("texts"))
    informative = likely.join(broadcast_if_small(repeated), "entity").where(given >= (1 - INFORMATION) * alone)
    revealing = informative.select("term").distinct().checkpoint()
    return words(keyed).join(broadcast_if_small(revealing), "term").select("text_key", "term").distinct()


def find(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``_spans``: personal data by form, then the revealing terms (kind ``term``).

    Each is a struct ``kind, start, end, value``, in characters from 0, end
    exclusive. Null and empty texts have none. Rows that repeat are judged
    alike. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).alias("text")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(text_col).alias("text_key"), text)
    terms = revealing_terms(docs, text_col).groupBy("text_key").agg(F.array_sort(F.collect_set("term")).alias("terms"))
    keyed = rows.join(broadcast_if_small(terms.checkpoint()), "text_key", "left")
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("terms", "|"), F.lit(r")(?!\p{L})"))
    base = base_spans(F.col("text"))
    with_terms = F.concat(base, _named(matches(F.col("text"), pattern), "term"))
    return keyed.select("row.*", F.when(F.col("terms").isNull(), base).otherwise(with_terms).alias("_spans"))


def sanitise(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every finding replaced by its kind in angle brackets, such as ``<email>``.

    Of findings that overlap, the first one, or the longest that starts there,
    is replaced together with what the others add to it. Columns and rows stay as they are.
    """
    text = F.col(text_col)
    ordered = F.array_sort(F.transform("_spans", lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("back"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def rebuilt(spans: Column) -> Column:
        return _with(F.array_insert(_accumulated(F.transform(spans, lambda s: s["end"]), F.greatest), 1, F.lit(0)), lambda ends: replaced(spans, ends))

    def replaced(spans: Column, ends: Column) -> Column:
        """``ends`` says up to where the findings before each one reach, and at last how far all do."""
        steps = F.zip_with(spans, F.slice(ends, F.lit(1), F.size(spans)), lambda s, at: F.struct(at.alias("at"), s["start"].alias("start"), s["kind"].alias("kind")))
        kept = F.filter(steps, lambda s: s["start"] >= s["at"])
        # Characters are counted from the start of a string, so each run first gets its own part of the text.
        first, last = lambda run: F.element_at(run, 1)["at"], lambda run: F.element_at(run, -1)["start"]
        pieces = lambda run: _with(
            F.substring(text, first(run) + 1, last(run) - first(run)),
            lambda part: F.transform(run, lambda s: F.concat(F.substring(part, s["at"] - first(run) + 1, s["start"] - s["at"]), F.lit("<"), s["kind"], F.lit(">"))),
        )
        done = _with(kept, lambda kept: F.array_join(F.flatten(F.transform(_runs(kept), pieces)), ""))
        return F.concat(done, F.substring(text, F.element_at(ends, -1) + 1, F.length(text)))

    return find(docs, text_col).withColumn(text_col, F.when(F.size("_spans") > 0, _with(ordered, rebuilt)).otherwise(text)).drop("_spans")


def document_findings(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in the whole ``documents`` table: counts by kind, places and a checksum of those found by form."""
    found = find(spark.read.parquet(f"{root}/documents.parquet")).select("doc_id", "_spans")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    by_form = F.filter("_spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(by_form), 256).alias("base_sha256"), listed(F.col("_spans")).alias("spans"))
