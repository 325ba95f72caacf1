"""Repairs of invented conversations against a search through all edits."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from eventflow.llm import turns

TURNS = "conv_id long, turn long, role string, text string, audit string"


def faults_of(rows):
    seen, found = set(), []
    for _, role, text in rows:
        said = text.rstrip(" \t\n\x0b\x0c\r")
        found.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def every_repair(rows, faults):
    """All edits that lead to a whole conversation, with their cost and the repaired lines, up to two inserts in a row."""
    found = [(0, "", "", [])]
    for k in range(len(rows) + 1):
        for _ in range(2):
            found += [(c + 5, a + "I", i + r[0], [*t, f"{r}:"]) for c, a, i, t in found if not a.endswith("II") for r in ("user", "assistant")]
        found = list({(c, a, i): (c, a, i, t) for c, a, i, t in found if re.fullmatch("s?(ua)*u?", i)}.values())
        if k == len(rows):
            return min((c, a, t) for c, a, i, t in found if re.fullmatch("(s?(ua)+)?", i))
        _, role, text = rows[k]
        after = [(c + 2, a + "D", i, t) for c, a, i, t in found]
        if faults[k] not in ("blank", "duplicate"):
            more = 5 if faults[k] else 0
            after += [(c + more, a + "K", i + (role[:1] or "-"), [*t, f"{role}:{text}"]) for c, a, i, t in found]
            after += [(c + more + 1, a + "R", i + r[0], [*t, f"{r}:{text}"]) for c, a, i, t in found for r in ("user", "assistant")]
        found = after


def invented_turns(seed=7, n=70):
    """Made-up turns with gaps, repeats, blanks, missing roles and turns without numbers."""
    draw = random.Random(seed)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    texts = ["Yes.", "No!", "Why?", "cut", "cut off ", " \n", "", None, "é. \t", "One.", "Two.", "Three."]
    return [(c, draw.choice([None, *range(8)]) if draw.random() < 0.3 else t, draw.choice(roles), draw.choice(texts), "clash")
            for c in range(n) for t in range(draw.randint(1, 6))]


def test_against_all_edits(spark):
    rows = invented_turns()
    table = spark.createDataFrame(rows, TURNS)
    for held_rows in (1 << 20, 2):
        found = turns.repair(table, held_rows=held_rows)
        repaired = {}
        for r in turns.repaired_turns(table, found).orderBy("conv_id", "turn").collect():
            repaired.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
            assert r["turn"] == len(repaired[r["conv_id"]])
        found = {r["conv_id"]: r for r in found.collect()}
        assert len(found) == len({c for c, *_ in rows})
        for conv, got in found.items():
            own = sorted(((t is not None, t or 0), r or "", x or "") for c, t, r, x, _ in rows if c == conv)
            faults = faults_of(own)
            cost, audit, lines = every_repair(own, faults)
            assert (got["cost"], got["audit"]) == (cost, audit)
            assert got["repaired_sha256"] == sha256("\n".join(lines).encode()).hexdigest()
            assert repaired.get(conv, []) == lines
            assert [got[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
            numbered = {t for (there, t), *_ in own if there}
            assert got["gaps"] == (max(numbered) - min(numbered) + 1 - len(numbered) if numbered else 0)
            initials = [r[:1] for _, r, _ in own]
            assert got["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_long_conversation_and_none(spark):
    long = spark.range(30_000).selectExpr("CAST(NULL AS STRING) conv_id", "id turn", "IF(id % 2 = 0, 'user', 'assistant') role", "concat('Turn ', id, '.') text")
    (got,) = turns.repair(long, held_rows=1000).collect()
    assert got["conv_id"] is None and got["cost"] == 0 and got["audit"] == "K" * 30_000
    assert turns.repair(spark.createDataFrame([], TURNS)).collect() == []
