"""The conversations are made up; many are broken on purpose."""

import hashlib
import random
import re
from functools import cache

from marquee.llm.repair import BLOCK_TURNS, cheapest_edits, edited_turns, repair_report
from tests.llm.rows import ODD_TEXTS

TURN = "conv_id bigint, turn bigint, role string, text string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_edits(turns):
    """Least (cost, edits) over all ways to edit the turns, with at most two inserts in a row."""

    @cache
    def best(i, last, inserted):
        ways = [(0, "")] if i == len(turns) and last in ("", "a") else []
        if inserted < 2:
            ways.append(step("I", 5, i, FOLLOWS[last][-1], inserted + 1))
        if i < len(turns):
            initial, fault = turns[i]
            ways.append(step("D", 2, i + 1, last, 0))
            if fault in (None, "truncated"):
                extra = 5 if fault else 0
                ways.append(step("R", 1 + extra, i + 1, FOLLOWS[last][-1], 0))
                if initial and initial in FOLLOWS[last]:
                    ways.append(step("K", extra, i + 1, initial, 0))
        return min(ways, default=(10**9, ""))

    def step(edit, cost, *state):
        rest, edits = best(*state)
        return cost + rest, edit + edits

    for i in range(len(turns), 0, -1):  # from the end, so that calls don't nest deeply
        for last in FOLLOWS:
            best(i, last, 0)
    return best(0, "", 0)


def cost_of(edits, turns):
    left = iter(turns)
    cost = {"D": 2, "I": 5, "K": 0, "R": 1}
    return sum(cost[e] + 5 * (e != "I" and next(left)[1] == "truncated" and e != "D") for e in edits)


def test_edits_are_the_least_of_the_cheapest():
    picked = random.Random(4)
    for n in [1, 2, 3, 4, 5, 6, 7, 8] * 60 + [BLOCK_TURNS, BLOCK_TURNS + 1, 3 * BLOCK_TURNS + 7] * 5:
        faults = picked.choice([[None], [None, None, None, "blank", "duplicate", "truncated"]])
        turns = [(picked.choice(["u", "a", "ua"[i % 2], "s", "t", ""]), picked.choice(faults)) for i in range(n)]
        edits = cheapest_edits(turns)
        assert len(edits) == n
        assert (cost_of("".join(edits), turns), "".join(edits)) == plain_edits(turns)


def plain_report(rows):
    """The report of one conversation's (turn, role, text), in plain Python."""
    key = lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.sha256(r[2].encode()).digest())
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows), key=key)
    seen, turns, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        said = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add((role, text))
        turns.append((role[:1], fault))
        if fault:
            counts[fault] += 1
    cost, audit = plain_edits(turns)
    out, last, left = [], "", iter(rows)
    for edit in audit:
        row = next(left) if edit != "I" else (None, None, "")
        if edit == "D":
            continue
        last = row[1][:1] if edit == "K" else FOLLOWS[last][-1]
        out.append(f"{row[1] if edit == 'K' else {'u': 'user', 'a': 'assistant'}[last]}:{row[2]}")
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    initials = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return gaps, *counts.values(), illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()


def test_reports_match_plain_python(spark):
    picked = random.Random(8)
    texts = ["Hello.", "What?", "Fine!", "and then", "x ", "", "\t", *(t for t in ODD_TEXTS if len(t or "") < 4000)]
    roles = ["user", "assistant", "user", "assistant", "system", None, "", "tool"]
    rows = [
        (c if c else None, picked.choice([None, *range(9)] if c % 3 else range(9)), picked.choice(roles), picked.choice(texts))
        for c in range(60)
        for _ in range(picked.randrange(1, 9))
    ]
    rows += [(70, i, roles[i % 2], f"Turn {i // 3}.") for i in range(300)] + [(71, 1, "user", "Again.")] * 5
    turns = spark.createDataFrame(rows, TURN).selectExpr("*", "1 as place", "2 as edits", "'x' as digest")
    found = {r.conv_id: tuple(r[1:]) for r in repair_report(turns).collect()}
    expected = {c: plain_report([r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    assert found == expected


def test_repaired_turns_take_turns(spark):
    rows = [(1, 0, "assistant", "Hi."), (1, 1, "user", "What now?"), (1, 2, "user", "Tell me."), (2, 0, "user", " ")]
    edits = edited_turns(spark.createDataFrame(rows, TURN)).orderBy("conv_id", "place").collect()
    assert [(r.conv_id, r.edit, r.new_role, r.text) for r in edits] == [
        (1, "D", None, "Hi."),
        (1, "K", "user", "What now?"),
        (1, "R", "assistant", "Tell me."),
        (2, "D", None, " "),
    ]
    assert repair_report(spark.createDataFrame([], TURN)).count() == 0
