"""Repair of the structure of conversations at the least cost.

A sound conversation may begin with a system message, and then user and assistant take
turns, the assistant last. Messages that are blank, repeated, cut off or out of turn are
kept, given the other role or deleted, and missing ones are inserted.

1. Spark finds each message's faults and sorts all messages, so that one letter stands for
   a message from here on. A conversation may lie in many partitions.
2. The letters of a conversation are aligned with the grammar by divide and conquer after
   Hirschberg. Costs of the first half, forward, and of the second, backward, meet in its
   middle, a value for each of the four states of the grammar; the best crossing splits the
   work. Only these vectors and the letters are held, never a table over all messages.
3. The edits are applied to the sorted messages as they stream by.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from welfarecast.llm.common import stored

SPACE = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5

# States are named by the last message's role: none yet, system, user, assistant.
ROLES = (None, "system", "user", "assistant")
# The state after a message of the role that is due, and where each role may follow.
DUE = (2, 2, 3, 2)
FOLLOWS = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
# Cost and edits that end a conversation from each state.
ENDS = ((0, ""), (2 * INSERT, "II"), (INSERT, "I"), (0, ""))

# A message's letter tells its role and its fault; the order is that of the number in `_rows`.
INITIALS, FAULTS = ("s", "u", "a", ""), ("", "cut off", "repeated", "blank")
LETTERS = {chr(97 + 4 * i + j): (initial, fault) for i, initial in enumerate(INITIALS) for j, fault in enumerate(FAULTS)}


def _moves(initial: str, fault: str) -> list[list[tuple[int, str] | None]]:
    """Cheapest edits, least in ASCII order, that take one message from state to state."""
    best = [[None] * 4 for _ in range(4)]
    for start in range(4):
        state = start
        for inserted in range(3):
            options = [("D", DELETE, state)]
            if fault in ("", "cut off"):
                more = CUT_OFF if fault else 0
                options.append(("R", REROLE + more, DUE[state]))
                if state in FOLLOWS.get(initial, ()):
                    options.append(("K", KEEP + more, FOLLOWS[initial][state]))
            for letter, cost, end in options:
                found = inserted * INSERT + cost, "I" * inserted + letter
                best[start][end] = min(best[start][end] or found, found)
            state = DUE[state]
    return best


MOVES = {letter: [(a, b, *move) for a, row in enumerate(_moves(*meaning)) for b, move in enumerate(row) if move]
         for letter, meaning in LETTERS.items()}


def _forward(letters: str, start: int) -> dict[int, tuple[int, int]]:
    """Each state's least cost, and its rank among all states by its edits in ASCII order.

    Edits of equally many messages never begin with one another, so ranks decide ties for
    whatever comes later.
    """
    now = {start: (0, 0)}
    for letter in letters:
        new = {}
        for a, b, cost, edits in MOVES[letter]:
            if a in now:
                found = now[a][0] + cost, now[a][1], edits
                if b not in new or found < new[b]:
                    new[b] = found
        order = sorted(new, key=lambda b: new[b][1:])
        now = {b: (new[b][0], rank) for rank, b in enumerate(order)}
    return now


def _backward(letters: str, end: int) -> dict[int, int]:
    """Each state's least cost of reaching ``end`` over the letters."""
    now = {end: 0}
    for letter in reversed(letters):
        new = {}
        for a, b, cost, _ in MOVES[letter]:
            if b in now:
                new[a] = min(new.get(a, now[b] + cost), now[b] + cost)
        now = new
    return now


def _between(letters: str, start: int, end: int) -> str:
    if len(letters) == 1:
        return next(edits for a, b, _, edits in MOVES[letters] if (a, b) == (start, end))
    half = len(letters) // 2
    first, second = _forward(letters[:half], start), _backward(letters[half:], end)
    middle = min(first.keys() & second.keys(), key=lambda s: (first[s][0] + second[s], first[s][1]))
    return _between(letters[:half], start, middle) + _between(letters[half:], middle, end)


def cheapest_edits(letters: str) -> tuple[int, str]:
    """Cost and edits (K keep, R give the role that is due, D delete, I insert) that make a
    conversation sound; of equally cheap ones the least in ASCII order."""
    states = _forward(letters, 0)
    end = min(states, key=lambda s: (states[s][0] + ENDS[s][0], states[s][1]))
    return states[end][0] + ENDS[end][0], (_between(letters, 0, end) if letters else "") + ENDS[end][1]


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = {}
    for batch in batches:
        rows = []
        for letters in batch["letters"].to_pylist():
            found = known.get(letters)
            if found is None:
                meanings = [LETTERS[x] for x in letters]
                faults = [fault for _, fault in meanings]
                pairs = sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(meanings, meanings[1:], strict=False))
                found = (faults.count("blank"), faults.count("repeated"), faults.count("cut off"), pairs, *cheapest_edits(letters))
                # Short conversations are often alike.
                if len(letters) <= 16 and len(known) < 1 << 16:
                    known[letters] = found
            rows.append(found)
        columns = zip(*rows, strict=True) if rows else [[]] * 6
        yield pa.record_batch([batch["conv_id"], batch["gaps"], *[pa.array(c, pa.string() if i == 5 else pa.int64()) for i, c in enumerate(columns)]],
                              ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])


def _rows(messages: DataFrame) -> DataFrame:
    """Messages with what their order depends on; null roles and texts become one blank."""
    return (messages.where("conv_id is not null")
            .select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
            .withColumns({"x": F.xxhash64("role", "text"), "y": F.xxhash64("text", F.lit(1), "role")}))


def _order() -> list:
    return [F.asc_nulls_first("turn"), "role", "x", "y"]


def audited_conversations(messages: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation.

    ``messages`` needs conv_id, turn, role and text; other columns are ignored. Messages are
    taken by turn, nulls first; those of the same turn by role and then in an order that
    their content fixes. Messages without conv_id are left out. An empty table gives no
    rows.

    Returns conv_id, gaps (turn numbers missing in between), the numbers of messages that
    are blank, duplicate (role and text came before) or truncated (no end of sentence), each
    counted for its first fault; illegal (neighbouring roles that may not follow each
    other), and cost and audit of the repair (see :func:`cheapest_edits`).
    """
    rows = _rows(messages)
    end = F.rtrim("text", F.lit(SPACE))
    initial = F.left("role", F.lit(1))
    number = 4 * F.coalesce(*[F.when(initial == x, i) for i, x in enumerate(INITIALS[:3])], F.lit(3))
    light = rows.select("conv_id", "turn", "role", "x", "y", number.alias("number"), (end == "").alias("blank"), (~F.right(end, F.lit(1)).isin(".", "!", "?")).alias("cut"))
    copies = F.row_number().over(Window.partitionBy("conv_id", "x", "y").orderBy(F.asc_nulls_first("turn")))
    lettered = light.withColumn("copy", copies).select(
        "conv_id", *["turn", "role", "x", "y"],
        F.char(97 + F.col("number") + F.when(F.col("blank"), 3).when(F.col("copy") > 1, 2).when(F.col("cut"), 1).otherwise(0)).alias("letter"))
    # Sorted over all partitions, so that a long conversation is spread over many tasks.
    pieces = (lettered.repartitionByRange("conv_id", *_order()).sortWithinPartitions("conv_id", *_order())
              .select("conv_id", "letter", F.spark_partition_id().alias("part")).mapInArrow(_pieces, "conv_id long, part int, piece int, letters string"))
    letters = pieces.groupBy("conv_id").agg(F.concat_ws("", F.transform(F.sort_array(F.collect_list(F.struct("part", "piece", "letters"))), lambda p: p["letters"])).alias("letters"))
    turns = light.groupBy("conv_id").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    return letters.join(turns, "conv_id").select("conv_id", "gaps", "letters").mapInArrow(
        _audit, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The letters of each run of rows of one conversation as one text."""
    piece = 0
    for batch in batches:
        ids, letters = batch["conv_id"].to_numpy(), "".join(batch["letter"].to_pylist())
        if not len(ids):
            continue
        starts = [0, *((ids[1:] != ids[:-1]).nonzero()[0] + 1).tolist()]
        found = [letters[a:b] for a, b in zip(starts, [*starts[1:], len(ids)], strict=True)]
        yield pa.record_batch([pa.array(ids[starts]), batch["part"].take(pa.array(starts)), pa.array(range(piece, piece + len(found)), pa.int32()), pa.array(found)],
                              ["conv_id", "part", "piece", "letters"])
        piece += len(found)


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each conversation's edits, which come first, to its messages in order."""
    conversation, edits, at, state, position = None, "", 0, 0, 0
    for batch in batches:
        out = []

        def insert():
            nonlocal at, state, position
            while edits[at: at + 1] == "I":
                state, at, position = DUE[state], at + 1, position + 1
                out.append((conversation, position, ROLES[state], ""))

        for key, audit, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "audit", "role", "text")), strict=True):
            if audit is not None:
                conversation, edits, at, state, position = key, audit, 0, 0, 0
            else:
                edit, at = edits[at], at + 1
                if edit != "D":
                    state = FOLLOWS[role[:1]][state] if edit == "K" else DUE[state]
                    position += 1
                    out.append((key, position, role if edit == "K" else ROLES[state], text))
            insert()
        columns = zip(*out, strict=True) if out else [[]] * 4
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.string()), strict=True)],
                              ["conv_id", "position", "role", "text"])


def repaired_messages(messages: DataFrame, audits: DataFrame) -> DataFrame:
    """Return conv_id, position (from 1), role and text of the repaired conversations.

    ``audits`` comes from :func:`audited_conversations` over the same messages. All messages
    of a conversation lie in one partition, in order, and are never held at once.
    """
    rows = _rows(messages).withColumn("audit", F.lit(None).cast("string"))
    heads = audits.select("conv_id", F.lit(None).cast("long").alias("turn"), *[F.lit(None).cast("string").alias(c) for c in ("role", "text")],
                          *[F.lit(None).cast("long").alias(c) for c in ("x", "y")], "audit")
    return (rows.unionByName(heads).repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *_order())
            .select("conv_id", "audit", "role", "text").mapInArrow(_replay, "conv_id long, position long, role string, text string"))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversation, found = None, None
    schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])
    for batch in batches:
        out = []
        for key, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text")), strict=True):
            if found is None or key != conversation:
                if found is not None:
                    out.append({"conv_id": conversation, "repaired_sha256": found.hexdigest()})
                conversation, found = key, hashlib.sha256(f"{role}:{text}".encode())
            else:
                found.update(f"\n{role}:{text}".encode())
        yield pa.RecordBatch.from_pylist(out, schema)
    if found is not None:
        yield pa.RecordBatch.from_pylist([{"conv_id": conversation, "repaired_sha256": found.hexdigest()}], schema)


def conversation_repairs(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """The audit of every conversation, with a digest of its repaired text.

    ``conversations`` lists in conv_id all conversations to report, also those of which no
    message is left; their counts are 0, and audit and text are empty. ``repaired_sha256``
    is taken of all ``role:text``, joined by line feeds.
    """
    audits = stored(audited_conversations(messages), "audits")
    digests = repaired_messages(messages, audits).mapInArrow(_digest, "conv_id long, repaired_sha256 string")
    ids = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
    return (ids.join(audits, "conv_id", "left").join(digests, "conv_id", "left")
            .fillna(0).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}))
