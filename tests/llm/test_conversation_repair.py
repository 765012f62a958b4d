"""Repairs against a search through every row and position, one edit at a time (all messages are made up)."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from monsoon.llm import conversation_repair
from monsoon.llm.conversation_repair import conversation_digests, repair_conversations

WHITE = " \t\n\x0b\x0c\r"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_repair(rows: list) -> dict:
    """``rows`` of (turn, role, text), with their repair by a table over rows and last roles."""
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        end = text.rstrip(WHITE)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
    best = {(0, ""): (0, "", [])}

    def offer(node, value):
        best[node] = min(best.get(node, value), value, key=lambda v: v[:2])

    for at in range(len(rows) + 1):
        for _ in range(3):
            for last in list(FOLLOWS):
                if (at, last) in best:
                    cost, audit, out = best[at, last]
                    for new, name in (("u", "user"), ("a", "assistant")):
                        if new in FOLLOWS[last]:
                            offer((at, new), (cost + 3, audit + "I", [*out, f"{name}:"]))
        if at == len(rows):
            break
        _, role, text = rows[at]
        for last in list(FOLLOWS):
            if (at, last) in best:
                cost, audit, out = best[at, last]
                offer((at + 1, last), (cost + 4, audit + "D", out))
                if faults[at] in ("", "truncated"):
                    cost += 3 * (faults[at] == "truncated")
                    if role[:1] and role[:1] in FOLLOWS[last]:
                        offer((at + 1, role[:1]), (cost, audit + "K", [*out, f"{role}:{text}"]))
                    for new, name in (("u", "user"), ("a", "assistant")):
                        if new in FOLLOWS[last]:
                            offer((at + 1, new), (cost + 3, audit + "R", [*out, f"{name}:{text}"]))
    cost, audit, out = min((best[len(rows), last] for last in ("", "a") if (len(rows), last) in best), key=lambda v: v[:2])
    turns = [t for t, _, _ in rows if t is not None]
    return {
        "gaps": max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
        **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
        "illegal": sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])),
        "cost": cost, "audit": audit, "lines": out,
    }


def sample_messages() -> list:
    rng = random.Random(4)
    texts = ["Yes.", "No!", "Why?", "broken off", "", " \n", None, "Sure.  ", "ok"]
    roles = ["user", "assistant", "user", "assistant", "system", None, "tool", ""]
    rows = []
    for conv in range(150):
        for turn in range(rng.randrange(1, 12)):
            text = rng.choice(texts) if rng.random() < 0.5 else f"Message {turn}."
            rows.append((conv, None if rng.random() < 0.1 else turn * rng.choice((1, 1, 2)), roles[turn % 2] if rng.random() < 0.6 else rng.choice(roles), text))
    return [*rows, rows[0], rows[5], (None, 1, "user", "Nobody's.")]


@pytest.mark.parametrize("block", [512, 3])
def test_repairs_equal_a_plain_table(spark, monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "BLOCK_ROWS", block)
    rows = sample_messages()
    groups = defaultdict(list)
    for conv, *row in rows:
        if conv is not None:
            groups[conv].append(tuple(row))
    repaired, audits = repair_conversations(spark.createDataFrame([(*r, "clash", 1) for r in rows], "conv_id long, turn long, role string, text string, place string, cost int"))
    digests = {r["conv_id"]: r["sha256"] for r in conversation_digests(repaired).collect()}
    found = {r["conv_id"]: r.asDict() for r in audits.collect()}
    assert set(found) == set(groups)
    for conv, own in groups.items():
        expected = plain_repair(own)
        lines = expected.pop("lines")
        assert {k: found[conv][k] for k in expected} == expected, own
        assert digests.get(conv) == (hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)


def test_no_messages_need_no_repair(spark):
    repaired, audits = repair_conversations(spark.createDataFrame([], "conv_id string, turn int, role string, text string"))
    assert repaired.collect() == [] and audits.collect() == [] and conversation_digests(repaired).collect() == []
