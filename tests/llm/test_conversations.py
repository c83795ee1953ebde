"""Conversation repair against a search over all edit strings."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from riskloom.llm import conversations

WHITE = "[\x20\x09-\x0D]"


def cheapest(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Search all edits of (initial, fault) turns in order of cost, then string; insertions go anywhere."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        state = at, roles[-2:] if len(roles) < 3 else "." + roles[-1]
        if (state, edits) in done or not re.fullmatch("(s?(ua)*u?)?", roles):
            continue
        done.add((state, edits))
        if cost > 2 * len(turns) or edits.endswith("III"):
            continue
        for role in "ua":
            heapq.heappush(queue, (cost + 5, edits + "I", at, roles + role))
        if at < len(turns):
            initial, fault = turns[at]
            heapq.heappush(queue, (cost + 2, edits + "D", at + 1, roles))
            if fault not in ("blank", "duplicate"):
                extra = 5 if fault else 0
                heapq.heappush(queue, (cost + extra, edits + "K", at + 1, roles + (initial or "x")))
                for role in "ua":
                    heapq.heappush(queue, (cost + extra + 1, edits + "R", at + 1, roles + role))


def expected(rows: list[tuple[int | None, str | None, str | None]]):
    """All result columns of one conversation, its rows given in order."""
    rows = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    seen, faults = set(), []
    for _, role, text in rows:
        visible = re.sub(WHITE, "", text)
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen
                      else None if visible[-1] in ".!?" else "truncated")
        seen.add((role, text))
    initials = [role[:1] for _, role, _ in rows]
    cost, audit = cheapest([(i if i in "sua" else "", f) for i, f in zip(initials, faults)])
    left, last, source = [], "", iter(rows)
    for edit in audit:
        _, role, text = (None, "", "") if edit == "I" else next(source)
        if edit != "D":
            role = role if edit == "K" else "assistant" if last == "u" else "user"
            left.append(f"{role}:{text}")
            last = role[0]
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256("\n".join(left).encode()).hexdigest())


@pytest.mark.parametrize("block_turns", [1024, 2])
def test_audit_equals_search_over_all_edits(spark, monkeypatch, block_turns):
    """Made-up conversations of at most seven turns, with every kind of damage."""
    monkeypatch.setattr(conversations, "BLOCK_TURNS", block_turns)
    rng = random.Random(block_turns)
    data = {}
    for conv in range(60):
        numbers = sorted(rng.sample(range(12), rng.randint(1, 7)))
        data[conv] = [(None if n == 0 else n, rng.choice(["user", "assistant", "system", "tool", None, ""]),
                       rng.choice(["Hi.", "How so?", "Well", "No! \n", " ", "", None, "x" * 50 + "."])) for n in numbers]
    data[60] = [(1, "user", "Hi."), (1, "user", "Hi."), (1, "user", "Hi."), (2, "assistant", "Yes.")]
    rows = [(conv, *row, 1) for conv, turns in data.items() for row in turns]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit int")
    got = {r[0]: tuple(r)[1:] for r in conversations.audit_conversations(df).collect()}
    assert got == {conv: expected(turns) for conv, turns in data.items()}
    left = conversations.repair_conversations(df).orderBy("conv_id", "position").collect()
    for conv, values in got.items():
        own = "\n".join(f"{r.role}:{r.text}" for r in left if r.conv_id == conv)
        assert hashlib.sha256(own.encode()).hexdigest() == values[-1]


def test_blocks_give_the_edits_of_the_whole(monkeypatch):
    rng = random.Random(5)
    for _ in range(30):
        turns = [(rng.choice("sua"), rng.choice([None, None, None, "truncated", "blank"])) for _ in range(200)]
        whole = conversations.join_blocks([conversations.solve(turns, [conversations.EMPTY])])
        parts = [conversations.solve(turns[i : i + 7], range(4)) for i in range(0, 200, 7)]
        assert conversations.join_blocks(parts) == whole


def test_equal_hashes_of_different_edits(monkeypatch):
    """With every hash alike, the order still follows the strings."""
    turns = [(random.Random(i).choice("uas"), None) for i in range(60)]
    want = conversations.solve(turns, range(4))
    monkeypatch.setattr(conversations.Edits, "_PRIME", 1)
    assert conversations.solve(turns, range(4)) == want


def test_no_rows_and_null_ids(spark):
    schema = "conv_id string, turn int, role string, text string"
    assert conversations.audit_conversations(spark.createDataFrame([], schema)).collect() == []
    df = spark.createDataFrame([(None, None, None, None), (None, 3, "user", "Hi.")], schema)
    row, = conversations.audit_conversations(df).collect()
    assert (row.conv_id, row.gaps, row.blank, row.cost, row.audit) == (None, 0, 1, 4, "DD")
