"""Conversation repair against a search through all edits. Conversations are made up."""

import heapq
import random

from tessera.llm import turn_repair

NEXT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}


def _search(signs):
    """Cheapest edits by trying ever dearer ones; equal costs in the order of the alphabet."""
    waiting, seen = [(0, "", 0, 0)], set()
    while True:
        cost, edits, at, state = heapq.heappop(waiting)
        if at == len(signs) and state in (0, 3):
            return cost, edits
        if (edits, at, state) in seen:
            continue
        seen.add((edits, at, state))
        steps = [(3, "I", at, NEXT[r][state]) for r in "ua" if state in NEXT[r]]
        if at < len(signs):
            sign = signs[at]
            steps.append((4, "D", at + 1, state))
            if sign != "x":
                extra = 3 * sign.isupper()
                steps += [(3 + extra, "R", at + 1, NEXT[r][state]) for r in "ua" if state in NEXT[r]]
                if state in NEXT.get(sign.lower(), ()):
                    steps.append((extra, "K", at + 1, NEXT[sign.lower()][state]))
        for more, edit, place, after in steps:
            heapq.heappush(waiting, (cost + more, edits + edit, place, after))


def test_edits_equal_a_full_search():
    chance = random.Random(4)
    with_rules = turn_repair.Repairs(["ua", chr(turn_repair.FIRST_RULE) * 2, "aa", "xu", "uU", "so"])
    without = turn_repair.Repairs([])
    for _ in range(250):
        signs = "".join(chance.choices("suaoSUAOx", k=chance.randrange(6)))
        assert with_rules[signs] == without[signs] == _search(signs), signs


def test_long_sequences():
    repairs = turn_repair.Repairs(["ua", chr(turn_repair.FIRST_RULE) * 2])
    assert repairs["s" + "ua" * 5_000] == (0, "K" * 10_001)
    assert repairs["u" * 4_001][0] == 3 * 2_000 + 3


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 3, "assistant", "Yes\n"),
        (2, 5, "user", "First?"), (2, None, "user", "Before."), (2, 9, "tool", "Out!"),
        (3, None, None, None), (3, None, None, None), (4, 0, "assistant", "Alone. "), (None, 1, "user", "No id."),
    ]
    table = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn int, role string, text string, cost int")
    got = {r.conv_id: r for r in turn_repair.repair_conversations(table).collect()}
    assert set(got) == {1, 2, 3, 4, None}
    numbers = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit)
    turns = lambda r: [tuple(t) for t in r.repaired]
    assert numbers(got[1]) == (1, 0, 1, 1, 1, 7, "KKDK")
    assert turns(got[1]) == [("system", "Be brief."), ("user", "Hi."), ("assistant", "Yes\n")]
    assert numbers(got[2]) == (3, 0, 0, 0, 2, 6, "KIKR")
    assert turns(got[2]) == [("user", "Before."), ("assistant", ""), ("user", "First?"), ("assistant", "Out!")]
    assert numbers(got[3]) == (0, 2, 0, 0, 1, 8, "DD") and turns(got[3]) == []
    assert numbers(got[4]) == (0, 0, 0, 0, 0, 3, "IK") and turns(got[4]) == [("user", ""), ("assistant", "Alone. ")]
    assert numbers(got[None])[-2:] == (3, "KI")


def test_no_conversations(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert turn_repair.repair_conversations(table).collect() == []
