"""Conversation repair against trying every edit; all chat turns here are made up for the test."""

import hashlib
import itertools
import random
import re

import pytest

from tablewright.llm.conversations import Repair, repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, step string"


def _cheapest(turns):
    """Cost and edits of the best repair by trying all ways to edit each turn and to insert around it."""
    best = {("", ""): 0}  # edits so far and roles so far
    def with_inserts(ways):
        out = dict(ways)
        for (edits, roles), cost in ways.items():
            for n in (1, 2):
                for more in itertools.product("ua", repeat=n):
                    key = (edits + "I" * n, roles + "".join(more))
                    out[key] = min(out.get(key, 99), cost + 3 * n)
        return out

    allowed = re.compile(r"s?(ua)*u?")
    best = with_inserts(best)
    for fault, _, role, _ in turns:
        ways = {}
        for (edits, roles), cost in best.items():
            new = [("D", "", 4)]
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                new += [("R", x, 3 + extra) for x in "ua"] + ([("K", role[0], extra)] if role[:1] in tuple("sua") else [])
            for kind, initial, more in new:
                key = (edits + kind, roles + initial)
                if allowed.fullmatch(key[1]):
                    ways[key] = min(ways.get(key, 99), cost + more)
        best = {k: c for k, c in with_inserts(ways).items() if allowed.fullmatch(k[1]) and c <= 4 * len(turns)}
    return min((cost, edits) for (edits, roles), cost in best.items() if re.fullmatch(r"(s?(ua)+)?", roles))


@pytest.mark.parametrize("seed", range(6))
def test_edits_are_the_cheapest_and_the_first_of_equals(seed):
    rng = random.Random(seed)
    for _ in range(60):
        roles, faults = ["user", "assistant", "system", "", "tool"], [None, None, None, "truncated", "blank", "duplicate"]
        turns = [(rng.choice(faults), i, rng.choices(roles, [5, 5, 2, 1, 1])[0], "x") for i in range(rng.randint(1, 5))]
        repair = Repair()
        edits = [e for t in turns for e in repair.add(t)] + list(repair.end())
        assert (sum(e.cost for e in edits), "".join(e.kind for e in edits)) == _cheapest(turns), turns


def test_memory_holds_only_what_is_undecided():
    repair, final, held = Repair(), 0, 0
    for i in range(5000):
        final += len(list(repair.add((None, i, "user" if i % 2 == 0 or i % 7 == 0 else "assistant", "x"))))
        held = max(held, max(len(repair._undecided(n)) for n in repair.best.values()))
    assert held < 50 and final > 4900


def test_report_and_repaired_turns(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 1, "assistant", "Hello!"), (1, 4, "user", "And"), (1, 5, "user", " \t"),
        (2, None, None, None), (2, None, None, None), (None, 3, "user", "é" * 200_000 + "."), (3, 1, "system", "Be kind."),
    ]
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)
    found = {r.conv_id: tuple(r)[1:] for r in repair_report(repair_conversations(table)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1] == (2, 1, 1, 1, 2, 12, "KKDDD", digest("user:Hi.\nassistant:Hello!"))
    assert found[2] == (0, 2, 0, 0, 1, 8, "DD", digest(""))
    assert found[None] == (0, 0, 0, 0, 0, 3, "KI", digest("user:" + "é" * 200_000 + ".\nassistant:"))
    assert found[3] == (0, 0, 0, 0, 0, 4, "D", digest(""))
    repaired = repair_conversations(table).where("conv_id = 1 AND role IS NOT NULL").orderBy("step")
    assert [(r.role, r.text) for r in repaired.collect()] == [("user", "Hi."), ("assistant", "Hello!")]


def test_no_conversations(spark):
    assert repair_report(repair_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
