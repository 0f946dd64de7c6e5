"""Conversations brought back into shape: an optional system message, then user and assistant in turn.

A message can be kept, given the role that its place needs, or deleted, and an
empty message can be inserted. The cheapest edits of a conversation are found
in two steps. A dynamic programme first gives the cost that remains at each
node, that is at each message and last role. An audit spells the edits by their
initials, and of all cheapest audits the least one counts. To find it, the
nodes on cheapest paths are ranked by the next 1, 2, 4, ... letters of their
least audit: each length combines two ranks and two pointers of the one before.
The pointers then spell an audit once for all conversations of equal rank.

Only a byte for each message goes into this step. Texts are shuffled once, to
apply the edits, and stream through their task, so a very long conversation
never has to fit into memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postsift.llm.arrow import ROWS

#: Costs of the edits; a message that is cut off and stays costs ``TRUNCATED`` more.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: White space, and the characters that end a complete message.
SPACE, ENDINGS = " \t\n\x0b\x0c\r", ".!?"
#: Faults of a message, by number.
BLANK, DUPLICATE, CUT_OFF = 1, 2, 3
#: Messages solved at a time.
AT_ONCE = 1 << 16

# The last role is none, system, user or assistant (0 to 3). A message is coded as
# its own role, 0 if it has none of these, plus 4 times its fault. END follows the last message.
CODES, END = 16, 16
NEVER = 1 << 40
#: The role that an inserted or changed message gets after each last role.
NEXT = np.array([2, 2, 3, 2])
LETTERS = "DIKR"


def _moves() -> tuple[np.ndarray, np.ndarray]:
    """Cost and resulting role of D, I, K and R for each code and last role; I stays at the message."""
    cost, role = np.full((CODES + 1, 4, 4), NEVER), np.zeros((CODES + 1, 4, 4), dtype=np.int64)
    role[:, :, 1], cost[:, :, 1] = NEXT, INSERT
    for code in range(CODES):
        own, fault = code % 4, code // 4
        for last in range(4):
            role[code, last, 0], cost[code, last, 0] = last, DELETE
            if fault in (BLANK, DUPLICATE):
                continue
            extra = TRUNCATED if fault == CUT_OFF else 0
            role[code, last, 3], cost[code, last, 3] = NEXT[last], REROLE + extra
            if own == NEXT[last] or own == 1 and last == 0:
                role[code, last, 2], cost[code, last, 2] = own, extra
    return cost, role


MOVE_COST, MOVE_ROLE = _moves()


def _steps() -> np.ndarray:
    """Least cost from each last role to each role after a message of each code, insertions before it included."""
    steps = np.full((CODES + 1, 4, 4), NEVER)
    steps[END, [0, 3], [0, 3]] = 0
    for code in range(CODES):
        for last in range(4):
            for letter in (0, 2, 3):
                after = MOVE_ROLE[code, last, letter]
                steps[code, last, after] = min(steps[code, last, after], MOVE_COST[code, last, letter])
    for _ in range(2):
        steps = np.minimum(steps, INSERT + steps[:, NEXT, :])
    return steps


STEPS = _steps()


@dataclass
class Nodes:
    """Some runs of messages, with what the cheapest edits from each node still cost.

    ``cost[i, r]`` belongs to message ``i`` after role ``r``. Each run ends in a
    node for what follows it, at ``ends``, whose cost is given.
    """

    codes: np.ndarray
    ends: np.ndarray
    cost: np.ndarray = field(init=False)

    def solve(self, after: np.ndarray) -> Nodes:
        left = np.repeat(self.ends, np.diff(self.ends, prepend=-1)) - np.arange(len(self.codes))
        steps, reach = STEPS[self.codes], 1
        while (far := np.flatnonzero(left > reach)).size:  # combine the steps of 2, 4, 8, ... messages
            first, second = steps[far], steps[far + reach]
            steps[far] = np.min(first[:, :, :, None] + second[:, None, :, :], axis=2)
            reach *= 2
        run = np.searchsorted(self.ends, np.arange(len(self.codes)))
        self.cost = np.minimum(NEVER, np.min(steps + after[run][:, None, :], axis=2))
        self.cost[self.ends] = after
        return self

    def least_audits(self, starts: np.ndarray, roles: np.ndarray) -> tuple[list[str], np.ndarray]:
        """The least of the cheapest audits of each run from its start and last role, and its final role."""
        n = len(self.codes)
        at, last = np.arange(n)[:, None, None], np.arange(4)[None, :, None]
        place = np.minimum(at + np.array([1, 0, 1, 1]), n - 1)
        target = MOVE_ROLE[self.codes]
        cheapest = MOVE_COST[self.codes] + self.cost[place, target] == self.cost[:, :, None]
        cheapest[self.ends] = False
        letter = np.where(cheapest.any(axis=2), cheapest.argmax(axis=2), -1)
        chosen = np.maximum(letter, 0)[:, :, None]
        onward = np.take_along_axis(place * 4 + target, chosen, axis=2)[:, :, 0]
        # A run's last message may be the end mark, which has no letter.
        stay = np.where(self.codes == END, at[:, 0, 0] + 1, at[:, 0, 0])
        stay[self.ends] = self.ends
        onward = np.where(letter < 0, stay[:, None] * 4 + last[:, :, 0], onward).ravel()
        letters, rank, pointers = letter.ravel(), letter.ravel() + 1, [onward]
        begin = starts * 4 + roles
        while not np.isin(pointers[-1][begin] // 4, self.ends).all():
            jump = pointers[-1]
            rank = np.unique(rank * (int(rank.max()) + 1) + rank[jump], return_inverse=True)[1]
            pointers.append(jump[jump])
        _, one, same = np.unique(rank[begin], return_index=True, return_inverse=True)
        spelled = [_spell(start, pointers, letters) for start in begin[one]]
        return [spelled[s] for s in same], pointers[-1][begin] % 4


def _spell(start: int, pointers: list[np.ndarray], letters: np.ndarray) -> str:
    levels = 0
    while levels < len(pointers) - 1 and letters[pointers[levels][start]] >= 0:
        levels += 1
    path = np.array([start])
    for jump in pointers[levels::-1]:
        path = np.stack([path, jump[path]], axis=1).ravel()
    found = letters[path]
    return "".join(LETTERS[x] for x in found[found >= 0])


def cheapest_audits(conversations: list[bytes]) -> list[tuple[int, str]]:
    """Cost and audit of each conversation, given as the codes of its messages."""
    found = {i: _long_audit(c) for i, c in enumerate(conversations) if len(c) > AT_ONCE}
    short = [i for i in range(len(conversations)) if i not in found]
    if short:
        sizes = np.array([len(conversations[i]) + 2 for i in short])  # with the end mark and the node after it
        ends = np.cumsum(sizes) - 1
        starts, roles = ends - sizes + 1, np.zeros(len(short), dtype=np.int64)
        codes = b"".join(conversations[i] + bytes([END, END]) for i in short)
        nodes = Nodes(np.frombuffer(codes, dtype=np.uint8), ends).solve(np.zeros((len(short), 4), dtype=np.int64))
        audits, _ = nodes.least_audits(starts, roles)
        found |= dict(zip(short, zip(nodes.cost[starts, 0].tolist(), audits)))
    return [found[i] for i in range(len(conversations))]


def _long_audit(codes: bytes) -> tuple[int, str]:
    """The same for one conversation in parts, so that memory for nodes is bounded."""
    whole = codes + bytes([END])
    parts = [np.frombuffer(whole[i : i + AT_ONCE] + bytes([END]), dtype=np.uint8) for i in range(0, len(whole), AT_ONCE)]
    after = [np.zeros(4, dtype=np.int64)]
    for part in reversed(parts):
        after.append(Nodes(part, np.array([len(part) - 1])).solve(after[-1][None]).cost[0])
    cost, audit, role = int(after.pop()[0]), [], np.zeros(1, dtype=np.int64)
    for part in parts:
        nodes = Nodes(part, np.array([len(part) - 1])).solve(after.pop()[None])
        found, role = nodes.least_audits(np.zeros(1, dtype=np.int64), role)
        audit += found
    return cost, "".join(audit)


REPORT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each conversation of a partition in which its messages lie together and in order."""
    names: list = []
    codes: list[bytearray] = []
    turns: list[tuple[int, int, int]] = []  # first one, last one and number of different ones
    waiting = 0

    def report() -> pa.RecordBatch:
        rows = []
        for code, (first, last, different), (cost, audit) in zip(codes, turns, cheapest_audits(list(map(bytes, codes)))):
            seen = np.frombuffer(code, dtype=np.uint8)
            role, faults = seen % 4, np.bincount(seen // 4, minlength=4).tolist()
            after_user = (role[:-1] == 2) & (role[1:] == 3)
            after_others = ((role[:-1] == 1) | (role[:-1] == 3)) & (role[1:] == 2)
            illegal = len(role) - 1 - int((after_user | after_others).sum())
            rows.append((last - first + 1 - different if different else 0, *faults[1:], illegal, cost, audit))
        *counts, audits = zip(*rows)
        arrays = [pa.array(names, type=id_type), *(pa.array(c, pa.int64()) for c in counts), pa.array(audits, pa.string())]
        return pa.RecordBatch.from_arrays(arrays, names=["conv_id", *REPORT, "audit"])

    for batch in batches:
        id_type = batch["conv_id"].type
        for name, turn, code in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "code"))):
            if not names or names[-1] != name:
                if waiting >= AT_ONCE:
                    yield report()
                    names, codes, turns, waiting = [], [], [], 0
                names.append(name)
                codes.append(bytearray())
                turns.append((0, 0, 0))
            codes[-1].append(code)
            waiting += 1
            first, last, different = turns[-1]
            if turn is not None and (not different or turn != last):
                turns[-1] = (first if different else turn, turn, different + 1)
    if names:
        yield report()


def _messages(table: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, said``: null roles and texts as empty ones, and a digest of both."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = F.unhex(F.md5(F.concat_ws(":", F.length(role).cast("string"), role, text)))
    return table.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"), said.alias("said"))


def audit(table: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``table``, and the cheapest way to mend it.

    ``table`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Messages are taken by turn, null turns first, and within a turn
    in an order that depends on their content. Returns for each conversation:

    * ``gaps``: turns missing between the first and the last one;
    * ``blank``, ``duplicate``, ``truncated``: messages by their first fault,
      which is no text, the role and text of an earlier message, or no final mark;
    * ``illegal``: neighbours whose roles may not follow each other;
    * ``cost`` and ``audit``: the cheapest edits in order, as K for keep, R for
      a changed role, D for delete and I for insert. Of several the first in
      alphabetical order counts.

    Blank and repeated messages are always deleted. Null roles and texts count
    as empty, and null ids as one conversation. An empty table gives an empty
    result.
    """
    initial, last = F.left("role", F.lit(1)), F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    role = F.when(initial == "s", 1).when(initial == "u", 2).when(initial == "a", 3).otherwise(0)
    # One shuffle by conversation serves the search for repeats and the audit; it carries no texts.
    light = _messages(table).select("conv_id", "turn", "said", role.alias("role"), last.alias("last")).repartition("conv_id")
    nth = F.row_number().over(Window.partitionBy("conv_id", "said").orderBy(F.asc_nulls_first("turn")))
    fault = F.when(F.col("last") == "", BLANK).when(F.col("nth") > 1, DUPLICATE).when(~F.col("last").isin(*ENDINGS), CUT_OFF).otherwise(0)
    coded = light.withColumn("nth", nth).withColumn("code", F.col("role") + 4 * fault)
    ordered = coded.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "said", "nth").select("conv_id", "turn", "code")
    schema = T.StructType([table.schema["conv_id"], *(T.StructField(c, T.LongType()) for c in REPORT), T.StructField("audit", T.StringType())])
    return ordered.mapInArrow(_audit_partition, schema)


def _mend_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the audit that comes before each conversation's messages."""
    name, letters, last, place = None, iter(""), "", 0
    out: list[tuple] = []

    def add(role: str | None, text: str) -> None:
        nonlocal last, place
        role = role or ("assistant" if last == "u" else "user")
        out.append((name, place, role, text))
        last, place = role[0], place + 1

    def flush() -> pa.RecordBatch:
        columns = list(zip(*out)) or [()] * 4
        out.clear()
        types = [id_type, pa.int64(), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["conv_id", "place", "role", "text"])

    for batch in batches:
        id_type = batch["conv_id"].type
        for start in range(0, len(batch), ROWS):
            part = batch.slice(start, ROWS)
            for conv_id, is_message, role, text in zip(*(part[c].to_pylist() for c in ("conv_id", "is_message", "role", "text"))):
                if not is_message:
                    for _ in letters:  # insertions after the last message
                        add(None, "")
                    name, letters, last, place = conv_id, iter(text), "", 0
                    continue
                while (letter := next(letters)) == "I":
                    add(None, "")
                if letter != "D":
                    add(role if letter == "K" else None, text)
            yield flush()
    for _ in letters:
        add(None, "")
    if out:
        yield flush()


def repair(table: DataFrame, audits: DataFrame) -> DataFrame:
    """The messages of ``table`` after the edits of ``audits``, as ``conv_id, place, role, text``.

    ``audits`` comes from :func:`audit`. ``place`` counts from 0. The messages
    of a conversation lie together and in order. One that loses all its messages
    has no row.
    """
    first = audits.select(
        "conv_id", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("role"), F.col("audit").alias("text"),
        F.lit(None).cast("binary").alias("said"), F.lit(False).alias("is_message"),
    )
    both = first.unionByName(_messages(table).withColumn("is_message", F.lit(True))).repartition("conv_id")
    ordered = both.sortWithinPartitions("conv_id", "is_message", F.asc_nulls_first("turn"), "said")
    fields = [table.schema["conv_id"], T.StructField("place", T.LongType()), T.StructField("role", T.StringType()), T.StructField("text", T.StringType())]
    return ordered.select("conv_id", "is_message", "role", "text").mapInArrow(_mend_partition, T.StructType(fields))


def digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation written as lines of ``role:text``.

    ``repaired`` comes straight from :func:`repair`, whose order it relies on.
    Messages are hashed as they stream by.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, state = None, None
        for batch in batches:
            done = []
            for start in range(0, len(batch), ROWS):
                part = batch.slice(start, ROWS)
                for conv_id, place, role, text in zip(*(part[c].to_pylist() for c in ("conv_id", "place", "role", "text"))):
                    if place == 0:
                        if state:
                            done.append((name, state.hexdigest()))
                        name, state = conv_id, hashlib.sha256()
                    state.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            id_type = batch["conv_id"].type
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], id_type), pa.array([d for _, d in done], pa.string())], names=["conv_id", "sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([name], id_type), pa.array([state.hexdigest()])], names=["conv_id", "sha256"])

    return repaired.mapInArrow(digest, T.StructType([repaired.schema["conv_id"], T.StructField("sha256", T.StringType())]))
