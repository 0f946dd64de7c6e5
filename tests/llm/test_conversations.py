import heapq
import random
import re
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from postsift.llm import conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, audit string"
SHAPE = re.compile(r"(s?(ua)+)?")


def cheapest(messages):
    """Least cost, then least audit, by a search that tries every edit: ``(cost, audit, repaired)``."""
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, roles, kept = heapq.heappop(queue)
        if i == len(messages) and SHAPE.fullmatch(roles):
            return cost, audit, list(kept)
        if (i, roles) in done or len(roles) > len(messages) + 3:
            continue
        done.add((i, roles))

        def go(price, letter, step, role=None, text=""):
            after = roles + role[0] if role else roles
            if re.fullmatch(r"s?(ua)*u?", after):
                heapq.heappush(queue, (cost + price, audit + letter, i + step, after, kept + ((role, text),) if role else kept))

        for role in ("user", "assistant"):
            go(3, "I", 0, role)
        if i < len(messages):
            role, text, fault = messages[i]
            go(4, "D", 1)
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault == "truncated" else 0
                if role:
                    go(extra, "K", 1, role, text)
                for new in ("user", "assistant"):
                    go(3 + extra, "R", 1, new, text)


def faults(messages):
    seen, found = set(), []
    for role, text in messages:
        bare = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        found.append((role, text, fault))
    return found


def test_repairs_equal_a_full_search(spark):
    # Made-up chats with every kind of fault.
    pick = random.Random(4)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    texts = ["Hello.", "Yes!", "no end", "Why?\n", " \t", "", " "]
    rows = [(c, t, pick.choice(roles), pick.choice(texts), "x") for c in range(250) for t in range(pick.randint(1, 7))]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    audits = conversations.audit(table).cache()
    reports = {r.conv_id: r for r in audits.collect()}
    repaired = conversations.repair(table, audits)
    kept = {}
    for r in sorted(repaired.collect(), key=lambda r: (r.conv_id, r.place)):
        kept.setdefault(r.conv_id, []).append((r.role, r.text))
    for conv_id, group in groupby(rows, key=lambda r: r[0]):
        messages = faults([(role, text) for _, _, role, text, _ in group])
        cost, audit, want = cheapest(messages)
        got = reports[conv_id]
        assert (got.cost, got.audit, kept.get(conv_id, [])) == (cost, audit, want), messages
        assert [got.blank, got.duplicate, got.truncated] == [sum(f == x for *_, f in messages) for x in ("blank", "duplicate", "truncated")]
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(messages, messages[1:])]
        assert got.illegal == sum(p not in ("su", "ua", "au") for p in pairs)


def test_odd_rows(spark):
    # Made-up messages: null turns, roles, texts and ids, a repeated row, missing turns.
    rows = [
        (1, None, "system", "Be kind.", "x"), (1, 4, "user", "Hi.", "x"), (1, 9, "assistant", "Hello.", "x"), (1, 9, "assistant", "Hello.", "x"),
        (2, None, None, None, "x"), (None, 0, "user", "Hi.", "x"), (None, 1, "assistant", "Ho." * 300_000, "x"),
    ]
    table = spark.createDataFrame(rows, SCHEMA)
    audits = conversations.audit(table)
    got = {r.conv_id: r for r in audits.collect()}
    assert (got[1].gaps, got[1].duplicate, got[1].audit, got[1].cost) == (4, 1, "KKKD", 4)
    assert (got[2].gaps, got[2].blank, got[2].audit) == (0, 1, "D")
    assert got[None].audit == "KK"
    assert {r.conv_id: r.n for r in conversations.repair(table, audits).groupBy("conv_id").agg(F.count("*").alias("n")).collect()} == {1: 3, None: 2}
    assert len(conversations.digests(conversations.repair(table, audits)).collect()) == 2
    empty = conversations.audit(table.limit(0))
    assert empty.collect() == [] and conversations.repair(table.limit(0), empty).collect() == []


@pytest.mark.parametrize("size", [1, 3, 50, 1000])
def test_parts_of_a_long_conversation_agree(monkeypatch, size):
    pick = random.Random(size)
    codes = bytes(pick.choice([2, 3, 2, 3, 1, 0, 6, 11, 14, 15]) for _ in range(size))
    whole = conversations.cheapest_audits([codes])
    monkeypatch.setattr(conversations, "AT_ONCE", 7)
    assert [conversations._long_audit(codes)] == whole
