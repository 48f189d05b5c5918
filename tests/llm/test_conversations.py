"""Repaired conversations against a search through all edits. All turns are made up for the tests."""

import hashlib
import random
import re
from itertools import pairwise, product

import pytest

from severitas.llm import conversations

SOUND = re.compile("(s?(ua)+)?")
SCHEMA = "conv_id bigint, turn bigint, role string, text string, id string, position string, block string"


def cheapest_edits(roles, faults):
    """Least cost and first letters of all edits with up to two inserts in each place."""
    inserts = ["", "u", "a", "uu", "ua", "au", "aa"]
    best = None
    choices = []
    for role, fault in zip(roles, faults):
        extra = 3 * (fault == "t")
        kept = [] if fault in "bd" else [("K", role, extra), ("R", "u", 3 + extra), ("R", "a", 3 + extra)]
        choices.append([("I" * len(i) + x, i + r, 3 * len(i) + c) for i in inserts for x, r, c in [("D", "", 4), *kept]])
    for path in product(*choices, [("I" * len(i), i, 3 * len(i)) for i in inserts]):
        if SOUND.fullmatch("".join(r for _, r, _ in path)):
            found = sum(c for _, _, c in path), "".join(x for x, _, _ in path)
            best = min(best or found, found)
    return best


def solved(roles, faults, size):
    """Cost and letters with blocks of ``size`` turns."""
    parts = [(roles[i : i + size], faults[i : i + size]) for i in range(0, len(roles), size)]
    cost, path, last = conversations.join_blocks([(len(r), conversations.solve_block(r, f)) for r, f in parts])
    letters = [conversations.written_out(state, digits, r)[0] for (state, digits), (r, _) in zip(path, parts)]
    return cost, "".join(letters) + "I" * len(conversations.ENDINGS[last])


def test_edits_are_the_cheapest_and_first():
    short = [(r, f) for n in (1, 2) for r in product("suax", repeat=n) for f in product(" bdt", repeat=n)]
    draw = random.Random(1)
    longer = [(draw.choices("suax", k=3), draw.choices("  bdt", k=3)) for _ in range(120)]
    for roles, faults in short + longer:
        roles, faults = "".join(roles), "".join(faults)
        assert {solved(roles, faults, size) for size in (1, 2, 3)} == {cheapest_edits(roles, faults)}


def test_blocks_do_not_change_the_answer():
    draw = random.Random(2)
    for _ in range(200):
        size = draw.randint(1, 60)
        roles, faults = "".join(draw.choices("suax", [1, 5, 5, 1], k=size)), "".join(draw.choices("   bdt", k=size))
        assert solved(roles, faults, 7) == solved(roles, faults, size)


def plain_report(turns):
    """The report of one conversation, whose turns are in order, with edits from ``solved``."""
    seen, faults = set(), ""
    for _, role, text in turns:
        ended = text.strip(" \t\n\x0b\x0c\r")
        faults += "b" if not ended else "d" if (role, text) in seen else " " if ended[-1] in ".!?" else "t"
        seen.add((role, text))
    roles = "".join(r[0] if r[:1] in ("s", "u", "a") else "x" for _, r, _ in turns)
    cost, audit = solved(roles, faults, len(roles))
    numbers = [n for n, *_ in turns if n is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in pairwise(roles))
    lines, at = [], 0
    for letter in audit:
        due = "assistant" if lines and not lines[-1].startswith(("system:", "assistant:")) else "user"
        if letter == "I":
            lines.append(f"{due}:")
            continue
        _, role, text = turns[at]
        at += 1
        if letter != "D":
            lines.append(f"{role if letter == 'K' else due}:{text}")
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit, digest


@pytest.mark.parametrize("block_bits", [9, 2])
def test_reports_and_repaired_turns(spark, monkeypatch, block_bits):
    monkeypatch.setattr(conversations, "BLOCK_BITS", block_bits)
    draw = random.Random(block_bits)
    texts = ["Hello.", "Hello.", "How so?", "cut off", "", " \n", "é!  ", "a:b\nc."]
    rows = []
    for key in range(60):
        for turn in range(draw.choice([1, 2, 5, 8, 40])):
            number = draw.choice([turn * 2, None]) if key % 7 == 0 else turn + turn // 3
            rows.append((key, number, draw.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]), draw.choice(texts)))
    rows += rows[5:30]  # loaded twice
    rows += [(None, 1, "user", "No id."), (None, 3, "user", "No id.")]
    every = spark.createDataFrame([(k,) for k in [*range(60), None, 99, 99]], "conv_id bigint")
    table = spark.createDataFrame([(*r, "i", "p", "b") for r in rows], SCHEMA).repartition(5)
    found = {r["conv_id"]: tuple(r)[1:] for r in conversations.checked_conversations(table, every).collect()}
    assert found.pop(99) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    for key, result in found.items():
        own = sorted((r[1:] for r in rows if r[0] == key), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
        assert result == plain_report(own), key
    assert len(found) == 61


def test_odd_tables(spark):
    table = spark.createDataFrame(
        [(None, 1, "user", "Hi.", "i", "p", "b"), (None, 2, "assistant", None, "i", "p", "b"), (1, -(2**63), None, "x.", "i", "p", "b"),
         (1, 2**63 - 1, "user", "y" * 100_000, "i", "p", "b")], SCHEMA)
    report, repaired = conversations.repair(table)
    assert {r["id"]: (r["blank"], r["audit"]) for r in report.collect()} == {None: (1, "KDI"), 1: (0, "DD")}
    assert [(r["role"], r["text"]) for r in repaired.orderBy("position", "part").collect()] == [("user", "Hi."), ("assistant", "")]
    report, repaired = conversations.repair(table.limit(0))
    assert report.count() == repaired.count() == 0
    assert conversations.digests(repaired).count() == 0
