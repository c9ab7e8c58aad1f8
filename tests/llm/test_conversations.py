"""Conversation repair against an exhaustive search and hand-made cases."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random
import re

from dyadspark.llm.conversations import cheapest_edits, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, `a.b` int"


def exhaustive(turns: str) -> tuple[int, str]:
    """All edit sequences in order of cost, then audit, until one gives a legal conversation."""
    heap = [(0, "", 0, "")]
    while True:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if not re.fullmatch("(s?(ua)*u?)?", roles):
            continue
        for r in "ua":
            heapq.heappush(heap, (cost + 3, audit + "I", at, roles + r))
        if at < len(turns):
            turn, more = turns[at], 3 * turns[at].isupper()
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, roles))
            if turn != "x":
                heapq.heappush(heap, (cost + more, audit + "K", at + 1, roles + turn.lower()))
                for r in "ua":
                    heapq.heappush(heap, (cost + more + 3, audit + "R", at + 1, roles + r))


def test_cheapest_edits_match_an_exhaustive_search():
    for n in range(4):
        for turns in map("".join, itertools.product("suaoUAx", repeat=n)):
            assert cheapest_edits(turns) == exhaustive(turns), turns
    rng = random.Random(4)
    for _ in range(60):
        turns = "".join(rng.choices("suaoSUAx", k=rng.randint(4, 6)))
        assert cheapest_edits(turns) == exhaustive(turns), turns


def test_a_long_conversation_is_repaired_whole():
    assert cheapest_edits("ua" * 20_000 + "x") == (4, "K" * 40_000 + "D")


def test_report_and_repaired_turns(spark):
    # Chat turns made up for the test, with nulls, repeats, equal numbers and a conversation without turns.
    rows = [(1, 0, "system", "Be kind.", 1), (1, 1, "user", "Hello there", 1), (1, 3, "assistant", "Hi.", 1), (1, 3, "assistant", "Hi.", 1),
            (2, None, "user", None, 1), (2, None, None, "Who?", 1), (3, 5, "assistant", "Yes!", 1), (None, 0, "user", "A.", 1), (None, 1, "assistant", "B.", 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(1,), (2,), (3,), (None,), (9,), (9,)], "conv_id long")
    found = {r.conv_id: r for r in repair_report(df, ids).collect()}
    text = {None: "user:A.\nassistant:B.", 1: "system:Be kind.\nuser:Hello there\nassistant:Hi.", 3: "user:\nassistant:Yes!", 2: "", 9: ""}
    assert set(found) == set(text)
    for key, expected in text.items():
        assert found[key].repaired_sha256 == hashlib.sha256(expected.encode()).hexdigest(), key
    assert tuple(found[1])[1:8] == (1, 0, 1, 1, 1, 7, "KKKD")
    assert tuple(found[2])[1:8] == (0, 1, 0, 0, 1, 8, "DD")
    assert tuple(found[9])[1:8] == (0, 0, 0, 0, 0, 0, "")
    turns = {(r.conv_id, r.place): (r.role, r.text, r.edit) for r in repaired_turns(df).collect()}
    assert turns[3, 0] == ("user", "", "I") and turns[3, 1] == ("assistant", "Yes!", "K") and len(turns) == 7


def test_no_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair_report(none).collect() == [] and repaired_turns(none).collect() == []
