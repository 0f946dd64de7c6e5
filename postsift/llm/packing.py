"""Documents packed into fixed-length token sequences.

The documents of a partition, in their order, form one stream of tokens. A
dynamic programme chooses where to cut it into sequences of at most ``length``
tokens so that the cost of padding and of cut-up documents is lowest: a cut
between documents is free, one between sentences costs a little, one inside a
sentence more. With linear padding the best previous cut is the minimum of a
sliding window, which a monotone queue yields in constant time per cut.

Partitions are packed on their own, so no text is shuffled and a lost task is
redone alone. What remains at a partition's end is cut into sequences whose
lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import deque
from collections.abc import Iterator
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from postsift.llm.arrow import utf8_values

#: Cost of a cut, in tokens of padding.
BETWEEN_SENTENCES, IN_SENTENCE = 4, 24
#: Tokens between the places where a long sentence may be cut.
STRIDE = 32
#: Tokens that are packed at a time.
SEGMENT = 1 << 19
#: Words whose ids are remembered at a time, and bytes of a text split at a time.
KNOWN_WORDS, CHUNK = 1 << 19, 1 << 20
#: Lower-case words of Latin letters, which normalising leaves as they are and splitting leaves whole.
LATIN_WORD = re.compile("[a-zß-öø-ɏ]+").fullmatch
#: Byte-level vocabularies write each byte as a printable character: itself, or the next one from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = dict(zip((b for b in range(256) if b not in PRINTABLE), range(256, 512)))
#: Marks the last id of a word that ends a sentence.
ENDS_SENTENCE = 1 << 31


class WordIds:
    """Token ids of whole texts, looked up word by word.

    The tokenizer never joins characters across white space, so a text's ids
    are those of its words in a row. Ids are kept as packed 32-bit integers.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.known: dict[bytes, bytes] = {}
        self.tails = {t.encode(): self.tokenizer.encode(t, add_special_tokens=False).ids for t in ("", *".,;:!?")}

    def _learn(self, words: list[bytes]) -> None:
        """Remember the ids of new words; those of Latin letters take the short way past normalising and splitting."""
        if len(self.known) > KNOWN_WORDS:
            # Frequent words are met early, so the later half is the one to do without.
            for word in list(islice(reversed(self.known), KNOWN_WORDS // 2)):
                del self.known[word]
        tokenize, others = self.tokenizer.model.tokenize, []
        for word in set(words).difference(self.known):
            core = word.rstrip(b".,;:!?")
            lower = core.decode().lower()
            tail = self.tails.get(word[len(core) :])
            if tail is None or not LATIN_WORD(lower):
                others.append(word)
                continue
            letters = lower if lower.isascii() else lower.encode().decode("latin-1").translate(BYTE_CHARACTERS)
            self._remember(word, [token.id for token in tokenize(letters)] + tail)
        found = self.tokenizer.encode_batch_fast([w.decode() for w in others], add_special_tokens=False)
        for word, encoding in zip(others, found):
            self._remember(word, encoding.ids)

    def _remember(self, word: bytes, ids: list[int]) -> None:
        if ids and word.rstrip(b"\"')]").endswith((b".", b"!", b"?")):
            ids[-1] |= ENDS_SENTENCE
        self.known[word] = array("I", ids).tobytes()

    def of(self, text: bytes) -> np.ndarray:
        parts, start = [], 0
        while start < len(text):
            end = text.find(b" ", start + CHUNK)
            end = end if end >= 0 else len(text)
            words = text[start:end].split()
            try:
                parts += [self.known[w] for w in words]
            except KeyError:
                self._learn(words)
                parts += [self.known[w] for w in words]
            start = end
        return np.frombuffer(b"".join(parts), dtype=np.uint32)


def cut_places(marked: np.ndarray, doc_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in a stream where it may be cut, ascending, and the cost of each."""
    sentence_ends = np.flatnonzero(marked & ENDS_SENTENCE) + 1
    natural = np.union1d(np.append(sentence_ends, 0), doc_ends)
    regular = np.arange(0, len(marked), STRIDE)
    last = natural[np.searchsorted(natural, regular, side="right") - 1]
    places = np.union1d(natural, regular[regular - last >= STRIDE])
    cost = np.full(len(places), IN_SENTENCE)
    cost[np.isin(places, sentence_ends)] = BETWEEN_SENTENCES
    cost[np.isin(places, doc_ends)] = 0
    cost[0] = 0
    return places, cost


def best_cuts(places: np.ndarray, cost: np.ndarray, length: int) -> list[int]:
    """The cheapest cuts of a stream, from 0 to a place less than ``length`` before its end.

    ``places`` starts with 0 and has no gap of more than ``length``. The tokens
    behind the last cut are left for the next segment.
    """
    at, extra = places.tolist(), cost.tolist()
    total, before = [0] * len(at), [0] * len(at)
    window = deque([0])
    for j in range(1, len(at)):
        here = at[j]
        while at[window[0]] < here - length:
            window.popleft()
        i = before[j] = window[0]
        total[j] = total[i] + at[i] + length - here + extra[j]
        key = total[j] + here
        while window and total[window[-1]] + at[window[-1]] >= key:
            window.pop()
        window.append(j)
    open_ends = range(int(np.searchsorted(places, at[-1] - length, side="right")), len(at))
    j = min(open_ends, key=lambda k: total[k] + at[k])
    cuts = [at[j]]
    while j:
        j = before[j]
        cuts.append(at[j])
    return cuts[::-1]


def power_cuts(start: int, end: int, length: int) -> list[int]:
    """Cuts of the last tokens of a partition into lengths that are powers of two."""
    cuts = [start]
    while cuts[-1] < end:
        cuts.append(cuts[-1] + min(1 << (end - cuts[-1]).bit_length() - 1, length))
    return cuts


def pack(
    docs: DataFrame,
    tokenizer_json: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 2048,
    end_id: int = 1,
) -> DataFrame:
    """Token sequences of at most ``length`` tokens that hold every document whole.

    ``length`` is a power of two and ``tokenizer_json`` the content of a
    tokenizer file. Each document's ids are followed by ``end_id``; null and
    empty texts have only that. Returns a row for each piece of a document:
    the id, ``start`` (the document's ids before the piece), ``length``,
    ``doc_tokens`` (the document's ids in all), ``sequence_id``, ``offset``
    (the piece's place there) and ``ids`` (little-endian unsigned 32-bit).
    Rows that repeat an id are documents of their own. An empty table gives an
    empty result. Sequence ids are unique, not gapless.
    """
    if length & (length - 1) or length < STRIDE:
        raise ValueError(f"length must be a power of two of at least {STRIDE}")
    id_type = pa.int64() if docs.schema[id_col].dataType == T.LongType() else None

    # A worker keeps the values of broadcasts, so the words it has learned serve all its tasks.
    kept = docs.sparkSession.sparkContext.broadcast([])

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs as many tasks as there are cores
        if not kept.value:
            kept.value.append(WordIds(tokenizer_json))
        word_ids = kept.value[0]
        next_sequence = TaskContext.get().partitionId() << 32
        names: list = []  # of the documents in the stream, with the ids already packed and all ids of each
        packed: list[int] = []
        sizes: list[int] = []
        stream: list[np.ndarray] = []
        waiting = 0

        def emit(last: bool) -> pa.RecordBatch:
            nonlocal next_sequence, names, packed, sizes, stream, waiting
            marked = np.concatenate(stream)
            ids = (marked & ~np.uint32(ENDS_SENTENCE)).astype("<u4")
            doc_ends = np.cumsum(np.array(sizes) - np.array(packed))
            cuts = best_cuts(*cut_places(marked, doc_ends), length)
            if last:
                cuts += power_cuts(cuts[-1], len(ids), length)[1:]
            bounds = np.union1d(cuts, np.append(doc_ends[doc_ends < cuts[-1]], 0))
            starts, ends = bounds[:-1], bounds[1:]
            doc = np.searchsorted(doc_ends, starts, side="right")
            sequence = np.searchsorted(cuts, starts, side="right") - 1
            doc_starts = np.append(0, doc_ends[:-1])
            done, whole = np.array(packed), np.array(sizes)
            out = pa.RecordBatch.from_arrays(
                [
                    pa.array([names[d] for d in doc], type=id_type),
                    pa.array(starts - doc_starts[doc] + done[doc]),
                    pa.array(ends - starts),
                    pa.array(whole[doc]),
                    pa.array(sequence + next_sequence),
                    pa.array(starts - np.array(cuts)[sequence]),
                    pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], type=pa.binary()),
                ],
                names=["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )
            next_sequence += len(cuts) - 1
            cut = cuts[-1]
            first = int(np.searchsorted(doc_ends, cut, side="right"))
            if first < len(names):
                packed = [packed[first] + max(0, cut - int(doc_starts[first])), *packed[first + 1 :]]
            else:
                packed = []
            names, sizes, stream, waiting = names[first:], sizes[first:], [marked[cut:]], len(marked) - cut
            return out

        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), utf8_values(batch.column(1))):
                ids = np.append(word_ids.of(text or b""), np.uint32(end_id))
                names.append(name)
                packed.append(0)
                sizes.append(len(ids))
                stream.append(ids)
                waiting += len(ids)
                if waiting >= SEGMENT:
                    yield emit(last=False)
        if waiting:
            yield emit(last=True)

    schema = T.StructType(
        [T.StructField("id", docs.schema[id_col].dataType)]
        + [T.StructField(n, T.LongType()) for n in ("start", "length", "doc_tokens", "sequence_id", "offset")]
        + [T.StructField("ids", T.BinaryType())]
    )
    pieces = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(of_partition, schema)
    return pieces.withColumnRenamed("id", id_col)


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Content of a tokenizer file; the folder defaults to the one ``TOKENIZER_DIR`` names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text()


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The whole ``documents`` table in sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = pack(spark.read.parquet(f"{root}/documents.parquet"), read_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
