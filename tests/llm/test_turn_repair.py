"""Repaired conversations, against a search through all edits."""

import hashlib
import random
import re

from storyfeed.llm import turn_repair


def brute_force(turns):
    """``(cost, edits)``: the least of all edits of ``(initial, fault)`` turns that give ``(s?(ua)+)?``."""
    best = (1 << 40, "")

    def follow(k, made, cost, edits):
        nonlocal best
        if cost > best[0] or len(edits) > 2 * len(turns) + 2:
            return
        if k == len(turns) and re.fullmatch("(s?(ua)+)?", made):
            best = min(best, (cost, edits))
        steps = [("I", r, 5, 0) for r in "ua"]
        if k < len(turns):
            initial, fault = turns[k]
            steps.append(("D", "", 2, 1))
            if fault in (0, 3):
                steps += [("K", initial, 5 * (fault == 3), 1)] + [("R", r, 1 + 5 * (fault == 3), 1) for r in "ua"]
        for edit, role, more, on in steps:
            if re.fullmatch("s?(ua)*u?", made + role):
                follow(k + on, made + role, cost + more, edits + edit)

    follow(0, "", 0, "")
    return best


def test_cheapest_edits_of_short_conversations():
    make = random.Random(4)
    for _ in range(400):
        turns = [(make.choice("suuaax"), make.choice([0, 0, 0, 1, 2, 3])) for _ in range(make.randrange(7))]
        assert turn_repair.cheapest_edits(bytes(turn_repair.turn_code(*t) for t in turns)) == brute_force(turns), turns


def test_long_conversations_need_few_cost_vectors():
    turns = [("u", 0), ("a", 0)] * 5000
    codes = bytearray(turn_repair.turn_code(*t) for t in turns)
    assert turn_repair.cheapest_edits(codes) == (0, "K" * 10000)
    del codes[4000]
    cost, edits = turn_repair.cheapest_edits(codes)
    assert cost == 2 and edits == "K" * 3999 + "D" + "K" * 5999


def test_conversations_of_a_table(spark):
    # Made-up turns: a copy, a null text, a null turn, a cut-off sentence, an unknown role, a missing number.
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes!"), (1, 1, "assistant", "Yes!"), (1, 4, "user", "So?\n"), (1, 5, "tool", "Done."),
        (2, None, "system", "Be good."), (2, 3, "user", None), (2, 4, "user", "Cut off"), (2, 5, "assistant", "No."), (None, 0, "user", "x"),
        (7, None, None, None),
    ]
    table = spark.createDataFrame([(*r, 9) for r in rows], "conv_id long, turn long, role string, text string, cost int")
    known = spark.createDataFrame([(1,), (5,), (5,), (2,)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in turn_repair.repair(table, known).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert found == {
        1: (2, 0, 1, 0, 2, 3, "KKDKR", sha("user:Hi.\nassistant:Yes!\nuser:So?\n\nassistant:Done.")),
        2: (0, 1, 0, 1, 1, 5, "RDDK", sha("user:Be good.\nassistant:No.")),
        None: (0, 0, 0, 1, 0, 2, "D", sha("")), 5: (0, 0, 0, 0, 0, 0, "", sha("")), 7: (0, 1, 0, 0, 0, 2, "D", sha("")),
    }
    assert turn_repair.repair(table.limit(0)).count() == 0
