"""Payload identity, first-arrival appends and replay reports against plain-Python versions."""

import hashlib
import json
import os
from collections import defaultdict

import pandas as pd
import pytest

from fleetwx.functions.canonical import canonical_text, digest
from fleetwx.plans import jobs


def _python_digest(body):
    try:
        value = json.loads(body)
    except ValueError:
        return None
    text = json.dumps(value, sort_keys=True, separators=(", ", ": "), ensure_ascii=True)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def test_canonical_text_rules():
    assert canonical_text('{"b": 1,  "a": {"d": 5.0, "c": "é"}}') == '{"a": {"c": "\\u00e9", "d": 5.0}, "b": 1}'
    assert digest('{"a":1,"b":[1,2]}') == digest('{ "b" : [1, 2], "a" : 1 }')
    assert digest('{"a": 5}') != digest('{"a": 5.0}')
    assert digest("{not json") is None
    assert digest('{"t": NaN}') is None


def _tables(data_dir):
    w = pd.read_parquet(os.path.join(data_dir, "weather_responses.parquet"))
    f = pd.read_parquet(os.path.join(data_dir, "weather_fetches.parquet")).drop_duplicates("fetch_id")
    return w, f


def _accepted(fetches):
    rows = []
    for r in fetches.itertuples():
        try:
            value = json.loads(r.body)
        except ValueError:
            continue
        if not isinstance(value, dict) or value.get("success", None) is False:
            continue
        rows.append(r)
    return rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_payload_hash_matches_python(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    w, _ = _tables(data_dir)
    expected = {int(r.id): _python_digest(r.payload) for r in w.itertuples()}
    got = {r.id: r.payload_hash for r in jobs.payload_hash(spark, data_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_append_new_payloads_matches_python(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    w, f = _tables(data_dir)
    stored = {_python_digest(p) for p in w.payload}
    first = {}
    for r in sorted(_accepted(f), key=lambda r: (r.landed_at, r.fetched_at, r.fetch_id)):
        h = _python_digest(r.body)
        if h not in stored and h not in first:
            first[h] = r
    got = jobs.append_new_payloads(spark, data_dir).collect()
    assert {r.fetch_id for r in got} == {r.fetch_id for r in first.values()}
    assert {r.fetch_id: r.payload_hash for r in got} == {r.fetch_id: h for h, r in first.items()}
    ids = [r.id for r in got]
    assert len(set(ids)) == len(ids) and (not ids or min(ids) > w.id.max())
    assert {r.source for r in got} <= {"weather_api"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_duplicate_payload_report_matches_python(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    w, f = _tables(data_dir)
    deliveries = defaultdict(list)
    for r in w.itertuples():
        deliveries[_python_digest(r.payload)].append((r.location_query, r.fetched_at))
    for r in _accepted(f):
        deliveries[_python_digest(r.body)].append((r.location_query, r.fetched_at))
    expected = {
        h: (len(v), len({q for q, _ in v}), min(t for _, t in v), max(t for _, t in v))
        for h, v in deliveries.items()
        if len(v) >= 2
    }
    got = {
        r.payload_hash: (r.deliveries, r.query_count, pd.Timestamp(r.first_fetched_at, tz="UTC"),
                         pd.Timestamp(r.last_fetched_at, tz="UTC"))
        for r in jobs.duplicate_payload_report(spark, data_dir).collect()
    }
    assert got == expected


def test_ingest_weather_batch_store(spark, sf001):
    w, f = _tables(sf001)
    store = jobs.ingest_weather_batch(spark, sf001).collect()
    new = jobs.append_new_payloads(spark, sf001).count()
    assert len(store) == len(w) + new
    old = {r.id: r for r in store if r.id <= w.id.max()}
    assert len(old) == len(w)
    ids = [r.id for r in store]
    assert len(set(ids)) == len(ids)
    hashes = [r.payload_hash for r in store]
    assert all(hashes) and len(set(hashes)) == len({_python_digest(p) for p in w.payload}) + new
