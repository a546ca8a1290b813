"""Repair of conversations against an exhaustive search. All messages are made up for the test."""

import hashlib
import heapq
import random

import pytest

from welfarecast.llm.conversations import LETTERS, cheapest_edits, conversation_repairs, repaired_messages


def searched(letters):
    """Shortest path over all edits, with ties by the edits themselves."""
    queue = [(0, "", 0, "")]
    seen = set()
    while queue:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(letters) and (roles in ("", "a")):
            return cost, edits
        if (at, roles) in seen:
            continue
        seen.add((at, roles))
        due = "a" if roles == "u" else "u"
        heapq.heappush(queue, (cost + 5, edits + "I", at, due))
        if at < len(letters):
            initial, fault = LETTERS[letters[at]]
            heapq.heappush(queue, (cost + 2, edits + "D", at + 1, roles))
            if fault in ("", "cut off"):
                more = 5 if fault else 0
                heapq.heappush(queue, (cost + 1 + more, edits + "R", at + 1, due))
                if initial == due or (initial == "s" and roles == ""):
                    heapq.heappush(queue, (cost + more, edits + "K", at + 1, initial))
    return None


@pytest.mark.parametrize("length", [0, 1, 2, 3, 5, 8, 13, 40])
def test_cheapest_edits(length):
    chance = random.Random(length)
    for _ in range(400):
        # Blank and repeated messages, and other roles, are rarer than sound ones.
        letters = "".join(chance.choice("aeieieieibfjghkmno") for _ in range(length))
        assert cheapest_edits(letters) == searched(letters), letters


SCHEMA = "conv_id long, turn long, role string, text string, position string"


def test_conversations(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So. \n"),
            (2, 5, "assistant", "It is."), (2, 2, "user", "Is it?"), (2, 2, "user", "Is it?"), (2, 3, "assistant", " \t"), (2, None, "user", None),
            (3, 1, "user", "And then"), (4, 1, "tool", "Done."), (None, 1, "user", "Lost.")]
    messages = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 5)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:-1] for r in conversation_repairs(messages, ids).collect()}
    assert found == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (1, 2, 1, 0, 3, 6, "DKDDK"), 3: (0, 0, 0, 1, 0, 2, "D"), 4: (0, 0, 0, 0, 0, 2, "D"), 5: (0, 0, 0, 0, 0, 0, "")}
    digests = {r.conv_id: r.repaired_sha256 for r in conversation_repairs(messages, ids).collect()}
    assert digests[2] == hashlib.sha256(b"user:Is it?\nassistant:It is.").hexdigest()
    assert digests[1] == hashlib.sha256(b"system:Be brief.\nuser:Why?\nassistant:So. \n").hexdigest()
    assert digests[3] == digests[5] == hashlib.sha256(b"").hexdigest()


def test_a_long_conversation_is_joined_from_many_partitions(spark):
    """Thousands of messages of one conversation, in which every 50th answer is missing."""
    rows = [(7, i, ("user", "assistant")[i % 2], f"Message {i}.", "x") for i in range(6000) if i % 100 != 51]
    messages = spark.createDataFrame(rows, SCHEMA).repartition(9)
    found = conversation_repairs(messages, messages.select("conv_id")).collect()
    assert [(r.conv_id, r.gaps, r.illegal, r.cost) for r in found] == [(7, 60, 60, 120)]
    assert found[0].audit.count("D") == 60
    audits = conversation_repairs(messages, messages.select("conv_id"))
    fixed = repaired_messages(messages, audits).orderBy("position").collect()
    assert [r.position for r in fixed] == list(range(1, 5881))
    assert [r.role for r in fixed] == ["user", "assistant"] * 2940


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversation_repairs(empty, empty).count() == 0
