"""Repair of damaged conversations by the cheapest edits.

A sound conversation has at most one system message first and then user and
assistant messages in turn, a user's first and an assistant's last.  Edits
of a row, in order of their initials in an audit:

=========  ====  ======================================================
Delete     4     required for blank rows and repeated ones
Insert     3     an empty user or assistant message before the row
Keep       0
Rerole     3     to user or assistant
=========  ====  ======================================================

A row that breaks off (no ``.``, ``!`` or ``?`` at its end) costs 3 more
unless it is deleted.  Of equally cheap repairs the one whose audit comes
first in ASCII order is taken.

The edits form a lattice of rows and positions in the pattern.  Dijkstra's
search runs from both ends of it; where the two meet, every crossing of least
cost is finished and the least audit over all of them chosen.

A long conversation is cut into blocks of at most ``BLOCK_ROWS`` rows.  Each
block is solved by itself for every way to enter and leave it, and the same
search then runs over the blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monsoon.session import use_checkpoint_root

BLOCK_ROWS = 512
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3

# Positions in the pattern, the initials that may follow and where they lead.
START, SYSTEM, USER, ASSISTANT, DONE = range(5)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
WRITTEN = {USER: "user", ASSISTANT: "assistant"}
LEGAL = {"su", "ua", "au"}

INITIALS = "sua?"
SOUND, BROKEN_OFF, DELETE_ONLY = range(3)
Edge = tuple[int, int, int, str]


def _new_message(state: int) -> int:
    """Where an inserted or reroled message leads: only one of user and assistant fits."""
    return NEXT[state]["a" if state == USER else "u"]


def _best(edges: list[Edge]) -> list[Edge]:
    least: dict[tuple[int, int], tuple[int, str]] = {}
    for start, end, cost, audit in edges:
        least[start, end] = min(least.get((start, end), (cost, audit)), (cost, audit))
    return [(*ends, *value) for ends, value in least.items()]


def _with_inserts(state: int) -> Iterator[tuple[int, int, str]]:
    """Up to two inserted messages; a third would repeat a position at a cost."""
    for n in range(3):
        yield state, n * INSERT, "I" * n
        state = _new_message(state)


@cache
def edits_of(kind: int) -> list[Edge]:
    """Cheapest edits of one row between any two positions.

    ``kind`` is 3 x the place of its role in ``INITIALS`` + its fault.
    """
    role, fault = INITIALS[kind // 3], kind % 3
    edges = []
    for start in NEXT:
        for state, cost, audit in _with_inserts(start):
            edges.append((start, state, cost + DELETE, audit + "D"))
            if fault != DELETE_ONLY:
                cost += TRUNCATED * (fault == BROKEN_OFF)
                edges.append((start, _new_message(state), cost + REROLE, audit + "R"))
                if role in NEXT[state]:
                    edges.append((start, NEXT[state][role], cost, audit + "K"))
    return _best(edges)


ENDING = _best([(start, DONE, cost, audit) for start in NEXT for state, cost, audit in _with_inserts(start) if state == ASSISTANT or (state == START and not cost)])


def cheapest_path(steps: list[list[Edge]], start: int, goal: int) -> tuple[int, str] | None:
    """Cost and audit of the cheapest way through all steps, the least audit of equally cheap ones."""
    n = len(steps)
    found = ({(0, start): (0, "")}, {(n, goal): (0, "")})
    heaps = ([(0, 0, start)], [(0, 0, goal)])
    done: tuple[set, set] = (set(), set())
    least = None
    # Crossings of equal cost are finished too, so the search stops only beyond the least cost.
    while heaps[0] and heaps[1] and (least is None or heaps[0][0][0] + heaps[1][0][0] <= least):
        back = heaps[1][0] < heaps[0][0]
        _, taken, state = heappop(heaps[back])
        node = (n - taken if back else taken, state)
        if node in done[back]:
            continue
        done[back].add(node)
        if taken == n:
            continue
        cost, audit = found[back][node]
        for first, last, more, letters in steps[node[0] - back]:
            if (last if back else first) != state:
                continue
            other = (node[0] - 1, first) if back else (node[0] + 1, last)
            new = (cost + more, letters + audit if back else audit + letters)
            old = found[back].get(other)
            if old is None or new < old:
                found[back][other] = new
                if old is None or new[0] < old[0]:
                    heappush(heaps[back], (new[0], taken + 1, other[1]))
            if other in found[not back]:
                total = new[0] + found[not back][other][0]
                least = total if least is None else min(least, total)
    if least is None:
        return None
    return least, min(audit + found[1][node][1] for node, (cost, audit) in found[0].items() if node in found[1] and cost + found[1][node][0] == least)


@lru_cache(100_000)
def repair(kinds: bytes) -> tuple[int, str]:
    """Cheapest repair of a whole conversation, given the kind of each row."""
    return cheapest_path([*map(edits_of, kinds), ENDING], START, DONE)


def _moves(kinds: bytes, whole: bool) -> list[Edge]:
    """The cheapest repair of a whole conversation, or of a block of it for every way in and out."""
    if whole:
        return [(START, DONE, *repair(kinds))]
    steps = list(map(edits_of, kinds))
    return [(start, end, *way) for start in NEXT for end in NEXT if (way := cheapest_path(steps, start, end))]


def _illegal(kinds: bytes) -> int:
    roles = [INITIALS[k // 3] for k in kinds]
    return sum(a + b not in LEGAL for a, b in zip(roles, roles[1:]))


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the ways through each block; equal audits of a block share a ``rank``, in ASCII order from 1."""
    kind = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("audit", pa.string()), ("rank", pa.int32())])
    for batch in batches:
        kinds = [bytes(k) for k in batch.column("kinds").to_pylist()]
        moves = []
        for own, whole in zip(kinds, batch.column("whole").to_pylist()):
            ways = _moves(own, whole)
            ranks = {audit: rank for rank, audit in enumerate(sorted({w[3] for w in ways}), 1)}
            moves.append([dict(zip(("start", "end", "cost", "audit", "rank"), (*w, ranks[w[3]]))) for w in ways])
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array([_illegal(k) for k in kinds], pa.int64()), pa.array(moves, pa.list_(kind))], [*batch.schema.names, "illegal", "moves"]
        )


def _through_blocks(table: pa.Table) -> pa.Table:
    """Which way a long conversation takes through each of its blocks.

    Two audits of one block hold equally many rows, so neither begins the
    other and their ranks decide which whole audit comes first.
    """
    table = table.sort_by("block")
    steps = [[tuple(w.values()) for w in own] for own in table.column("ways").to_pylist()]
    ends = list(zip(table.column("last_kind").to_pylist(), table.column("first_kind").to_pylist()[1:]))
    ways = [[(start, end, cost, chr(rank)) for start, end, cost, rank in own] for own in steps]
    ending = [(start, end, cost, chr(len(audit) + 1)) for start, end, cost, audit in ENDING]
    _, ranks = cheapest_path([*ways, ending], START, DONE)
    taken = []
    for own, rank in zip(ways, ranks):
        taken.append(next(way for way in own if way[0] == (taken[-1][1] if taken else START) and way[3] == rank))
    tail = next(edge for edge in ENDING if edge[0] == taken[-1][1])
    before = len(taken) - 1
    return pa.table(
        {
            "conv_id": table.column("conv_id"),
            "block": table.column("block"),
            "start": pa.array([way[0] for way in taken], pa.int32()),
            "end": pa.array([way[1] for way in taken], pa.int32()),
            "tail": [""] * before + [tail[3]],
            "tail_cost": [0] * before + [tail[2]],
            "between": [0] * before + [sum(_illegal(bytes(pair)) for pair in ends)],
        }
    )


def _written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Messages of the repaired conversations: ``place`` is the row that one comes from or stands
    beside, ``step`` its order, ``role`` its new role if any, ``own`` false for inserted ones."""
    for batch in batches:
        number, place, step, role, own = [], [], [], [], []
        columns = (batch.column(c).to_pylist() for c in ("places", "kinds", "start", "audit"))
        for conversation, (places, kinds, state, audit) in enumerate(zip(*columns)):
            at = 0
            for letter in audit:
                if letter != "D":
                    state = NEXT[state][INITIALS[kinds[at] // 3]] if letter == "K" else _new_message(state)
                    number.append(conversation)
                    place.append(places[min(at, len(places) - 1)])
                    step.append(len(step))
                    role.append(None if letter == "K" else WRITTEN[state])
                    own.append(letter != "I")
                at += letter != "I"
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("conv_id").take(pa.array(number, pa.int64())),
                pa.array(place, pa.int64()), pa.array(step, pa.int64()), pa.array(role, pa.string()), pa.array(own, pa.bool_()),
            ],
            ["conv_id", "place", "step", "role", "own"],
        )


def repair_conversations(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair ``messages(conv_id, turn, role, text)``.

    Returns the repaired messages (``conv_id``, ``place`` and ``step``, which
    order them, ``role``, ``text``) and one row per conversation: ``conv_id``,
    ``gaps`` (turn numbers missing between the first and the last), ``blank``,
    ``duplicate`` and ``truncated`` (rows by their first fault), ``illegal``
    (neighbours whose roles do not follow each other), ``cost`` and ``audit``.

    Rows are taken by turn, nulls first, then by role and text.  A role is
    known by its first letter.  A null role or text counts as one space, so
    such a text is blank.  Rows without a conv_id are left out; other columns
    are ignored.  A conversation whose rows are all deleted has an audit but
    no repaired messages.
    """
    use_checkpoint_root(messages.sparkSession)
    space = lambda c: F.coalesce(F.col(c), F.lit(" ")).alias(c)
    rows = messages.filter("conv_id is not null").select("conv_id", "turn", space("role"), space("text"))
    # Ranges over all of the order split a long conversation over tasks.
    placed = (
        rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 64)).sortWithinPartitions("conv_id", "turn", "role", "text")
        .withColumn("place", F.monotonically_increasing_id()).checkpoint()
    )
    last = F.right(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    seen = placed.groupBy("conv_id", "role", F.md5("text")).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    faults = placed.select("conv_id", "turn", "place", F.substring("role", 1, 1).alias("initial"), last.alias("last")).join(seen, "place", "left")
    fault = (
        F.when(F.col("last") == "", "blank").when(F.col("new").isNull(), "duplicate").when(~F.col("last").isin(*".!?"), "truncated")
    )
    role = F.when(F.col("initial") == "s", 0).when(F.col("initial") == "u", 1).when(F.col("initial") == "a", 2).otherwise(3)
    kind = role * 3 + F.when(F.col("fault").isin("blank", "duplicate"), DELETE_ONLY).when(F.col("fault") == "truncated", BROKEN_OFF).otherwise(SOUND)
    kinds = faults.withColumn("fault", fault).select(
        "conv_id", "turn", "place", "fault", kind.alias("kind"), F.floor(F.col("place") / BLOCK_ROWS).alias("block")
    ).checkpoint()

    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = kinds.groupBy("conv_id").agg(
        F.coalesce(span, F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.coalesce(F.col("fault") == name, F.lit(False))).alias(name) for name in ("blank", "duplicate", "truncated")],
        (F.min("block") == F.max("block")).alias("whole"),
    )
    blocks = kinds.groupBy("conv_id", "block").agg(F.sort_array(F.collect_list(F.struct("place", "kind"))).alias("rows"))
    conv = messages.schema["conv_id"].dataType.simpleString()
    parts = blocks.join(counts.select("conv_id", "whole"), "conv_id").select("conv_id", "block", "whole", F.col("rows.place").alias("places"), F.col("rows.kind").alias("kinds"))
    solved = parts.mapInArrow(
        _solve,
        f"conv_id {conv}, block long, whole boolean, places array<long>, kinds array<int>, illegal long, "
        "moves array<struct<start: int, end: int, cost: long, audit: string, rank: int>>",
    ).checkpoint()
    ways = F.transform("moves", lambda m: F.struct(m["start"], m["end"], m["cost"], m["rank"]))
    through = (
        solved.filter(~F.col("whole"))
        .select("conv_id", "block", ways.alias("ways"), F.get("kinds", F.lit(0)).alias("first_kind"), F.element_at("kinds", -1).alias("last_kind"))
        .groupBy("conv_id").applyInArrow(_through_blocks, f"conv_id {conv}, block long, start int, end int, tail string, tail_cost long, between long")
    )
    start, end = F.coalesce("start", F.lit(START)), F.coalesce("end", F.lit(DONE))
    chosen = solved.join(through, ["conv_id", "block"], "left").withColumn("way", F.filter("moves", lambda m: (m["start"] == start) & (m["end"] == end))[0])
    chosen = chosen.select(
        "conv_id", "block", "places", "kinds", start.alias("start"),
        F.concat("way.audit", F.coalesce("tail", F.lit(""))).alias("audit"),
        (F.col("way.cost") + F.coalesce("tail_cost", F.lit(0))).alias("cost"),
        (F.col("illegal") + F.coalesce("between", F.lit(0))).alias("illegal"),
    )
    joined = F.array_join(F.sort_array(F.collect_list(F.struct("block", "audit")))["audit"], "")
    audits = counts.drop("whole").join(chosen.groupBy("conv_id").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), joined.alias("audit")), "conv_id")
    written = chosen.select("conv_id", "places", "kinds", "start", "audit").mapInArrow(_written, f"conv_id {conv}, place long, step long, role string, own boolean")
    texts = placed.select("place", F.col("role").alias("old_role"), "text")
    repaired = written.join(texts, "place").select(
        "conv_id", "place", "step", F.coalesce("role", "old_role").alias("role"), F.when(F.col("own"), F.col("text")).otherwise("").alias("text")
    )
    return repaired, audits


def conversation_digests(messages: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, in order of place and step.

    A hash needs all of its input in order, so one task reads a conversation;
    it reads a batch at a time and holds no more.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        result = lambda: pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])
        for batch in batches:
            kind = batch.column("conv_id").type
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if digest is None or conv != current:
                    if digest is not None:
                        yield result()
                    current, digest = conv, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
        if digest is not None:
            yield result()

    ordered = messages.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").select("conv_id", "role", "text")
    return ordered.mapInArrow(run, f"conv_id {messages.schema['conv_id'].dataType.simpleString()}, sha256 string")
