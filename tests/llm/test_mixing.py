"""Mixing to target weights: quotas met, repetitions as few as a direct search finds."""

import itertools

import pytest

from fleetwx.llm import mixing


def test_targets_stop_at_the_limit_and_share_the_excess():
    sizes = {"a": 10, "b": 1000, "c": 90, None: 0}
    got = mixing.targets(sizes, {"a": 5, "b": 2, "c": 1, None: 5}, 1100)
    assert got[None] == 0 and got["a"] == 30 and got["b"] + got["c"] == pytest.approx(1070)
    assert got["c"] == 270 and got["b"] == 800
    assert mixing.targets({}, {}, 0) == {}
    assert mixing.targets({"a": 0}, {"a": 5}, 0) == {"a": 0}


def fewest_repeats(sets, quotas, repeats):
    """The largest total, then the least cost of repetitions, over all ways to share single words."""
    ways = []
    for members, size in sets:
        amounts = itertools.product(range(repeats * size + 1), repeat=len(members))
        ways.append([dict(zip(members, a)) for a in amounts if sum(a) <= repeats * size])
    best = None
    for choice in itertools.product(*ways):
        got = {s: sum(c.get(s, 0) for c in choice) for s in quotas}
        if all(got[s] <= quotas[s] for s in quotas):
            cost = sum(max(0, sum(c.values()) - n * size) for c, (_, size) in zip(choice, sets) for n in range(1, repeats))
            best = min(best or (1, 0), (-sum(got.values()), cost))
    return best


@pytest.mark.parametrize("quotas", [{"a": 4, "b": 2, "c": 3}, {"a": 9, "b": 0, "c": 1}, {"a": 1, "b": 9, "c": 9}, {"a": 2, "b": 2, "c": 2}])
def test_flow_repeats_as_little_as_possible(quotas):
    sets = [(["a"], 1), (["a", "b"], 2), (["b", "c"], 1), (["c"], 0)]
    given = mixing.flow(sets, quotas, 3)
    totals = [sum(words for _, words in row) for row in given]
    assert all(sum(w for row in given for s, w in row if s == name) <= quotas[name] for name in quotas)
    assert all(name in members for (members, _), row in zip(sets, given) for name, _ in row)
    cost = sum(max(0, total - n * size) for total, (_, size) in zip(totals, sets) for n in (1, 2))
    assert (-sum(totals), cost) == fewest_repeats(sets, quotas, 3)


def test_documents_fill_the_quotas(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET", 20)
    rows = [(i, 7 + i % 5, ["hot"], i) for i in range(300)] + [(i, 10, ["hot", "small"], 0) for i in range(300, 310)]
    rows += [(i, 3, [None], 0) for i in range(310, 320)] + [(320, 0, ["hot"], 0), (None, 4, ["hot"], 0), (None, 4, ["hot"], 0), (321, 5, None, 0), (322, 5, [], 0), (323, 900, ["long"], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, sources array<string>, bucket int")
    quotas = {"hot": 1000, "small": 250, None: 70, "long": 1200}
    got = mixing.mix(docs, quotas).collect()
    assert sorted((r.doc_id or -1, r.size) for r in got) == sorted((r[0] or -1, r[1]) for r in rows)
    filled = {s: sum(u.words for r in got for u in r.taken_for if u.source == s) for s in quotas}
    assert filled == quotas
    assert all(r.taken == sum(u.words for u in r.taken_for) <= 3 * r.size for r in got)
    assert sum(0 < r.taken < r.size for r in got if r.sources == ["hot"]) <= 1
    assert "bucket" in got[0]
    again = mixing.mix(docs.repartition(5), quotas).collect()
    assert sorted((r.doc_id or -1, r.taken) for r in again) == sorted((r.doc_id or -1, r.taken) for r in got)
    assert mixing.mix(docs.limit(0), quotas).collect() == []


def test_too_many_sources_are_refused(spark):
    docs = spark.createDataFrame([(i, 1, [str(i)]) for i in range(5)], "doc_id long, size long, sources array<string>")
    with pytest.raises(ValueError):
        mixing.bounded_rows(docs, 4)
