"""Repair of conversations against a direct search over all edits.  All turns are made up for the test."""

import hashlib
import random
import re
from functools import lru_cache

import pytest

from fleetwx.llm import conversations as cv


def cheapest(turns):
    """The least cost and, among its edits, the alphabetically first; by trying each edit everywhere."""
    @lru_cache(None)
    def go(k, roles, inserts):
        if k == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            found = [(0, "")]
        else:
            found = []
        # What matters of the roles so far is how they may go on.
        short = lambda r: r if len(r) < 2 else ("ua" if r[-1] == "a" else "u")
        steps = [("I", 5, r, 0) for r in "ua"] if inserts < 2 else []
        if k < len(turns):
            initial, fault = turns[k]
            steps.append(("D", 2, "", 1))
            if fault != cv.DOOMED:
                extra = 5 if fault == cv.BROKEN else 0
                steps += [("K", extra, initial, 1)] + [("R", 1 + extra, r, 1) for r in "ua"]
        for edit, cost, role, on in steps:
            longer = roles + role
            if re.fullmatch("s?(ua)*u?", longer):
                rest = go(k + on, short(longer), 0 if on else inserts + 1)
                if rest:
                    found.append((cost + rest[0], edit + rest[1]))
        return min(found, default=None)
    return go(0, "", 0)


def test_prices_and_edits_match_a_direct_search():
    rng = random.Random(5)
    for n in [*range(8)] * 60 + [40] * 5:
        turns = [(rng.choice("suuaa-"), rng.choice([0, 0, 0, 1, 2])) for _ in range(n)]
        kinds = "".join(cv.kind(*t) for t in turns) + cv.END
        layers, before = cv.prices(kinds, (0, 0, 0, 0))
        assert (before[cv.NONE], cv.trace(kinds, layers, cv.NONE)[0]) == cheapest(tuple(turns)), turns


def direct(rows):
    """All results for one conversation's rows, in order."""
    seen, turns, faults = set(), [], [0, 0, 0]
    for _, _, role, text in rows:
        left = text.strip(cv.WHITE)
        fault = 0 if not left else 1 if (role, text) in seen else 2 if left[-1] not in ".!?" else None
        seen.add((role, text))
        if fault is not None:
            faults[fault] += 1
        turns.append((role[:1] if role[:1] in ("s", "u", "a") else "-", {None: cv.FINE, 2: cv.BROKEN}.get(fault, cv.DOOMED)))
    roles = "".join(t[0] for t in turns)
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    numbers = {r[1] for r in rows} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    cost, audit = cheapest(tuple(turns))
    lines, k, left = [], 0, ""
    for edit in audit:
        expected = "assistant" if left == "u" else "user"
        if edit == "K":
            lines.append(f"{rows[k][2]}:{rows[k][3]}")
            left = rows[k][2][0]
        elif edit in "RI":
            lines.append(f"{expected}:{rows[k][3] if edit == 'R' else ''}")
            left = expected[0]
        k += edit != "I"
    sha = hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None
    return (gaps, *faults, illegal, cost, audit, sha)


@pytest.mark.parametrize("segment", [1, 13])
def test_conversations(spark, monkeypatch, segment):
    monkeypatch.setattr(cv, "SEGMENT", segment)
    rng = random.Random(8)
    texts = ["Yes.", "No!", "Well", " \n", "", "So it is. \t", "Why?\x0b", "x" * 50_000 + "."]
    roles = ["user", "user", "assistant", "assistant", "system", "tool", ""]
    rows = [(c, t, rng.choice(roles), rng.choice(texts) + rng.choice(["", str(t) + "."])) for c in range(40) for t in range(rng.randrange(1, 9))]
    rows += [(100, t, "user" if t % 2 == 0 else "assistant", f"{t}.") for t in range(0, 250) if t % 37] + [(None, 0, "user", "Hm."), (None, None, "assistant", "First.")]
    rows += [(101, 5, "user", "Again.")] * 30 + [(102, None, "system", "Only.")]
    table = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, at int")
    got = cv.repair(table)
    sha = {r.conv_id: r.sha256 for r in cv.digests(got.turns).collect()}
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, sha.get(r.conv_id)) for r in got.conversations.collect()}
    own = {}
    for r in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        own.setdefault(r[0], []).append(r)
    assert found == {c: direct(r) for c, r in own.items()}


def test_nulls_and_no_rows(spark):
    table = spark.createDataFrame([(1, 1, None, None), (1, 2, "user", None)], "conv_id long, turn long, role string, text string")
    row = cv.repair(table).conversations.first()
    assert (row.blank, row.duplicate, row.audit, row.cost) == (2, 0, "DD", 4)
    none = cv.repair(table.limit(0))
    assert none.conversations.collect() == [] and none.turns.collect() == [] and cv.digests(none.turns).collect() == []
