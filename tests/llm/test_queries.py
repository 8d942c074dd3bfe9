"""The queries over whole tables, on the small tables with nulls and repeated rows, against direct computations."""

import hashlib
import os
import re
import zlib

import duckdb
import numpy as np
import pytest

from fleetwx.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def rows(odd, name, columns):
    return duckdb.sql(f"SELECT {columns} FROM read_parquet('{os.path.join(odd, name)}.parquet')").fetchall()


def test_repeated_passages(spark, odd):
    docs = [(i, WORD.findall(t or "")) for i, t in rows(odd, "documents", "doc_id, text")]
    first = {}
    for i, words in docs:
        for s in range(len(words) - 49):
            window = tuple(words[s : s + 50])
            first[window] = min(i, first.get(window, i))
    expected = []
    for i, words in docs:
        gone = np.zeros(len(words), bool)
        for s in range(len(words) - 49):
            if first[tuple(words[s : s + 50])] < i:
                gone[s : s + 50] = True
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        expected.append((i, len(words), int(gone.sum()), hashlib.sha256(kept.encode()).hexdigest()))
    assert sorted(map(tuple, queries.repeated_passages(spark, odd).collect())) == sorted(expected)


def test_nearest_vectors(spark, odd):
    usable = [(i, np.floor(256 * np.array(v, float)).astype(np.int64)) for i, v in rows(odd, "embeddings", "vec_id, embedding")
              if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    expected = []
    for q, x in {i: v for i, v in usable if i % 50 == 0}.items():
        best = sorted((-int(x @ v), i) for i, v in usable if i != q)[:5]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, queries.nearest_vectors(spark, odd).collect())) == sorted(expected)


def test_archived_pages(spark, odd):
    pages = [(i, (h or "").encode()) for i, h in rows(odd, "pages", "page_id, html")]
    first = {}
    for i, body in pages:
        first[body] = min(i, first.get(body, i))
    copy = lambda i, body: len(body) >= 100 and first[body] != i
    expected = [(i, len(b), hashlib.sha256(b).hexdigest(), "revisit" if copy(i, b) else "response", first[b] if copy(i, b) else None) for i, b in pages]
    got = queries.archived_pages(spark, odd).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_mixed_sources(spark, odd):
    docs = [(i, len(WORD.findall(t or "")), s) for i, t, s in rows(odd, "documents", "doc_id, text, source")]
    names = sorted({s for _, _, s in docs}, key=lambda s: (s is None, s or ""))
    sizes = {n: sum(k for _, k, s in docs if s == n) for n in names}
    got = queries.mixed_sources(spark, odd).collect()
    assert sorted((r.doc_id, r["size"], r.source_size) for r in got) == sorted((i, k, sizes[s]) for i, k, s in docs)
    assert all(0 <= r.taken <= 3 * r["size"] for r in got)
    assert sum({(r.source_size, r.target): r.target for r in got}.values()) == pytest.approx(sum(sizes.values()))
    taken = {}
    for r in got:
        taken[r.source_size, r.target] = taken.get((r.source_size, r.target), 0) + r.taken
    assert all(abs(words - target) <= 1 for (_, target), words in taken.items())


def test_language_learns_from_other_documents_only(spark, odd, monkeypatch):
    seen = []
    fit = queries.language.fit
    monkeypatch.setattr(queries.language, "fit", lambda docs: (seen.append({r.doc_id for r in docs.select("doc_id").collect()}), fit(docs))[1])
    got = queries.document_language(spark, odd).collect()
    held = {r.doc_id for r in got if r.held_out}
    assert held == {i for (i,) in rows(odd, "documents", "doc_id") if zlib.crc32(str(i).encode()) % 4 == 2}
    assert not held & seen[0] and {r.doc_id for r in got} == held | seen[0]
