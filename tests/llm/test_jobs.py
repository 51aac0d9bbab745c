"""What the jobs return for the tables of a folder, recomputed in plain Python."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderlens.llm import jobs, packing

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in jobs.read(spark, folder, "documents").collect()}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_personal_data_digests(spark, folder, texts):
    always = ["email", "ip", "card", "phone"]
    rows = jobs.personal_data(spark, folder).collect()
    assert len(rows) == len(texts)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for r in rows:
        spans = [(k, int(a), int(b)) for k, a, b in (s.split(":") for s in r.spans.split(",") if s)]
        base = sorted((s for s in spans if s[0] in always), key=lambda s: (s[1], always.index(s[0])))
        assert r.base_sha256 == sha(",".join(f"{k}:{a}:{b}" for k, a, b in base))
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == k for s in base) for k in always]
        assert [s[1:] for s in base if s[0] == "email"] == [m.span() for m in email.finditer(texts[r.doc_id])]
    assert sum(r.n_email for r in rows)


def test_quality_folds_and_verdicts(spark, folder, texts):
    rows = jobs.quality_scores(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)


def test_piece_checksums(spark, folder, texts):
    coder, pieces = Tokenizer.from_file(packing.default_tokenizer()), defaultdict(list)
    for r in jobs.packed_pieces(spark, folder).collect():
        pieces[r.doc_id].append(r)
    assert pieces.keys() == texts.keys()
    for doc, text in texts.items():
        ids = np.array(coder.encode(text, add_special_tokens=False).ids + [0], "<u4")
        for p in pieces[doc]:
            assert p.doc_tokens == len(ids) and p.ids_crc32 == zlib.crc32(ids[p.start:p.start + p.length].tobytes())
        assert sum(p.length for p in pieces[doc]) == len(ids)


def test_mix_sizes(spark, folder, texts):
    rows = jobs.source_mix(spark, folder).collect()
    assert {r.doc_id: r["size"] for r in rows} == {d: len(WORD.findall(t)) for d, t in texts.items()}
    assert all(r.taken <= 3 * r["size"] for r in rows)
    assert sum(r.taken for r in rows) == pytest.approx(sum(r["size"] for r in rows), abs=20)


def test_archived_page_digests(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in jobs.read(spark, folder, "pages").collect()}
    last = {html: max(p for p in pages if pages[p] == html) for html in pages.values() if len(html) >= 1000}
    want = {(p, len(h), hashlib.sha1(h).hexdigest(), "response" if last.get(h, p) == p else "revisit",
             None if last.get(h, p) == p else last[h]) for p, h in pages.items()}
    assert {tuple(r) for r in jobs.archived_pages(spark, folder).collect()} == want


def test_benchmark_digests(spark, folder, texts):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t))
    windows = defaultdict(set)
    for item in jobs.read(spark, folder, "benchmark").collect():
        own = words(item.text or "")
        for i in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[i:i + 10])].add(str(item.item_id))
    assert {len(w) for w in windows} == {10}
    want = set()
    for doc, text in texts.items():
        own = words(text)
        at = [i for i in range(len(own) - 9) if tuple(own[i:i + 10]) in windows]
        items = sorted({x for i in at for x in windows[tuple(own[i:i + 10])]})
        hit = len({j for i in at for j in range(i, i + 10)})
        want.add((doc, len(own), hit, len(items), sha(",".join(items)), hit > 0))
    assert {tuple(r) for r in jobs.benchmark_passages(spark, folder).collect()} == want
    assert any(w[-1] for w in want)
