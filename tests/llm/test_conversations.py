"""Conversation repair against a search through all repairs.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from fleetlake.llm import conversations
from fleetlake.llm.conversations import conversation_reports, repaired_conversations

SCHEMA = "conv_id long, turn long, role string, text string"
WELL_FORMED = re.compile(r"(s?(ua)+)?")


def faults_of(rows):
    seen, found = set(), []
    for _, role, text in rows:
        shown = text.rstrip(conversations.WHITE)
        found.append("blank" if not shown else "duplicate" if (role, text) in seen else "" if shown[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def best_repair(rows):
    """The cheapest edits and what they leave, by trying all of them."""
    faults = faults_of(rows)
    choices = []
    for (_, role, text), fault in zip(rows, faults, strict=True):
        options = [("D", 2, None)]
        if fault not in ("blank", "duplicate"):
            extra = 5 if fault == "truncated" else 0
            options += [("K", extra, (role, text)), ("R", extra + 1, ("user", text)), ("R", extra + 1, ("assistant", text))]
        choices.append(options)
    inserts = [[], [("I", 5, ("user", ""))], [("I", 5, ("assistant", ""))], [("I", 5, ("user", "")), ("I", 5, ("assistant", ""))]]
    best = None
    for picked in itertools.product(*choices):
        for places in itertools.product(inserts, repeat=len(rows) + 1):
            edits = [*places[0]]
            for edit, after in zip(picked, places[1:], strict=True):
                edits += [edit, *after]
            cost = sum(e[1] for e in edits)
            if best and cost > best[0]:
                continue
            left = [e[2] for e in edits if e[2]]
            if WELL_FORMED.fullmatch("".join(role[:1] or "-" for role, _ in left)):
                found = cost, "".join(e[0] for e in edits), "\n".join(f"{r}:{t}" for r, t in left)
                best = min(best or found, found)
    return best


def test_repairs_are_the_cheapest_ones(spark):
    draw = random.Random(5)
    data, expected = [], {}
    for conv in range(150):
        rows = [
            (t, draw.choice(["user", "user", "assistant", "assistant", "system", "tool", ""]), draw.choice(["One.", "Two!", "Thr", " ", "Four?"]))
            for t in range(draw.randrange(1, 5))
        ]
        expected[conv] = rows
        data += [(conv, *r) for r in rows]
    draw.shuffle(data)
    for r in conversation_reports(spark.createDataFrame(data, SCHEMA)).collect():
        cost, audit, text = best_repair(expected[r.conv_id])
        faults = faults_of(expected[r.conv_id])
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest()), expected[r.conv_id]
        assert (r.blank, r.duplicate, r.truncated) == tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
        initials = [role[:1] for _, role, _ in expected[r.conv_id]]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))


def test_nulls_gaps_ties_and_other_columns(spark):
    rows = [(None, None, None, None, 1), (None, 3, "user", "Hi.", 1), (None, 7, "assistant", "Yes.", 1), (2, None, None, None, 1)]
    turns = spark.createDataFrame(rows, SCHEMA + ", fault int").withColumnRenamed("fault", "position")
    found = {r.conv_id: r for r in conversation_reports(turns).collect()}
    assert (found[None].gaps, found[None].blank, found[None].audit) == (3, 1, "DKK")
    assert (found[2].gaps, found[2].cost, found[2].audit) == (0, 2, "D")
    kept = repaired_conversations(turns).orderBy("position").collect()
    assert [(r.conv_id, r.position, r.role, r.text, r.edit) for r in kept] == [(None, 0, "user", "Hi.", "K"), (None, 1, "assistant", "Yes.", "K")]
    assert conversation_reports(turns.limit(0)).count() == 0


def test_long_conversations_are_the_same_from_a_file(monkeypatch):
    draw = random.Random(3)
    rows = [(t, draw.choice(["user", "assistant", "system"]), draw.choice(["One.", "Tw", "Three!"]) * 9, draw.choice([0, 0, 1, 2])) for t in range(400)]
    repairs = []
    for held in (1, 700, 10**9):
        monkeypatch.setattr(conversations, "IN_MEMORY", held)
        talk = conversations.Conversation("1", conversations.Steps())
        for part in (rows[:150], rows[150:]):
            talk.add([r[0] for r in part], [True] * len(part), *([r[i] for r in part] for i in (1, 2, 3)))
        repairs.append((list(talk.repair()), talk.cost))
    edits = repairs[0][0]
    assert repairs[1:] == repairs[:1] * 2
    assert [e[2] for e in edits if e[0] != "I"] == [r[2] for r in rows]
    assert WELL_FORMED.fullmatch("".join(role[0] for letter, role, _ in edits if letter != "D"))
