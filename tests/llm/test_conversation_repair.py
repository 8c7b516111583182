"""Repaired conversations against a search through all edits, on small made-up conversations."""

import hashlib
import heapq
import random
import re

import pytest

from tallybook.llm.conversation_repair import cheapest_edits, repair_conversations, repair_reports

SPACES = " \t\n\x0b\x0c\r"
SCHEMA = "conv_id long, turn long, role string, text string"


def _faults(rows):
    """The first fault of each (role, text)."""
    seen, out = set(), []
    for role, text in rows:
        bare = text.strip(SPACES)
        out.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def _best(rows):
    """Least (cost, audit, repaired rows) over all edits, by trying them in order of cost."""
    faults = _faults(rows)
    heap, seen = [(0, "", 0, ())], set()
    while heap:
        cost, audit, at, done = heapq.heappop(heap)
        roles = "".join(role[0] for role, _ in done)
        if (at, roles) in seen:
            continue
        seen.add((at, roles))
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, list(done)
        steps = [(3, "I", 0, (role, "")) for role in ("user", "assistant")]
        if at < len(rows):
            (role, text), fault = rows[at], faults[at]
            steps.append((4, "D", 1, None))
            if fault in ("", "truncated"):
                extra = 3 if fault else 0
                steps += [(extra, "K", 1, (role, text)), *((3 + extra, "R", 1, (new, text)) for new in ("user", "assistant"))]
        for more, edit, used, turn in steps:
            after = done + ((turn,) if turn else ())
            if re.fullmatch("s?(ua)*u?", "".join(role[0] for role, _ in after)):
                heapq.heappush(heap, (cost + more, audit + edit, at + used, after))


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(11)
    texts = ["Yes.", "No!", "Why?", "and then", " ", "", "Good. \n", "well\t"]
    rows = {k: [(rng.choice(["user", "assistant", "assistant", "user", "system", "tool"]), rng.choice(texts)) for _ in range(rng.randint(1, 6))] for k in range(150)}
    rows[150] = [("user", "Hi."), ("assistant", "Ho.")] * 200
    return rows


def test_reports_match_a_search_through_all_edits(spark, conversations):
    rows = [(k, turn, *row) for k, turns in conversations.items() for turn, row in enumerate(turns)]
    random.Random(1).shuffle(rows)
    got = {r.conv_id: r for r in repair_reports(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    assert got.keys() == conversations.keys()
    for k, turns in conversations.items():
        row, faults = got[k], _faults(turns)
        assert (row.blank, row.duplicate, row.truncated) == tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
        assert row.illegal == sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        if k < 150:
            cost, audit, repaired = _best(turns)
            text = "\n".join(f"{role}:{text}" for role, text in repaired)
            assert (row.cost, row.audit, row.repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest()), turns
    assert got[150].audit == "KK" + "D" * 398 and got[150].gaps == 0


def test_repaired_turns_keep_order_and_numbers(spark):
    # Made-up turns: a gap, a turn without number, nulls, and rows of an unnamed conversation.
    rows = [(1, 4, "assistant", "Fine."), (1, None, "system", "Be kind."), (1, 2, "user", "How?"), (1, 4, "user", None), (None, 1, None, "Hm.")]
    turns = spark.createDataFrame(rows, SCHEMA)
    got = sorted(map(tuple, repair_conversations(turns).collect()), key=lambda r: (r[0] or 0, r[1]))
    assert got == [
        (None, 1, "D", 1, " ", "Hm."),
        (1, 1, "K", None, "system", "Be kind."),
        (1, 2, "K", 2, "user", "How?"),
        (1, 3, "K", 4, "assistant", "Fine."),
        (1, 4, "D", 4, "user", " "),
    ]
    assert {r.conv_id: r.gaps for r in repair_reports(turns).collect()} == {None: 0, 1: 1}
    assert repair_reports(turns.limit(0)).count() == 0


def test_a_very_long_conversation_is_searched_in_proportion():
    rng = random.Random(2)
    cost, audit = cheapest_edits(bytes(rng.choice([4, 8, 5, 9, 2]) for _ in range(50_000)))
    assert cost > 0 and sum(edit != "I" for edit in audit) == 50_000
