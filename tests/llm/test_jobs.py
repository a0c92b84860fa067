"""The corpus jobs over the smallest tables, against plain versions of what each returns."""

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from playtrail.llm import jobs
from tests.llm.test_documents import plain_spans
from tests.llm.test_repeated_lines import plain as plain_lines


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()}


def test_private_data(spark, small_dir, texts):
    rows = jobs.private_data_spans(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = plain_spans(texts[r.doc_id])
        spelled = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[2] == kind for s in spans) for kind in ("email", "ip", "card", "phone")]
        assert r.base_sha256 == hashlib.sha256(",".join(spelled).encode()).hexdigest()
        assert set(spelled) <= set(r.spans.split(",")) | {""}


def test_highest_products(spark, small_dir):
    vectors = {r.vec_id: np.floor(256 * np.array(r.embedding, float)) for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()}
    want = []
    for q in vectors:
        if q % 50 == 0:
            best = sorted((-int(vectors[q] @ v), k) for k, v in vectors.items() if k != q)[:5]
            want += [(q, rank, k, -score) for rank, (score, k) in enumerate(best, 1)]
    assert sorted(map(tuple, jobs.highest_products(spark, small_dir).collect())) == sorted(want)


def test_byte_shards(spark, small_dir, texts):
    shards = defaultdict(list)
    for r in jobs.byte_shards(spark, small_dir).collect():
        text = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(text) + 1, zlib.crc32(text), "bytes", None)
        shards[r.shard].append(r.slot)
    assert set(shards) <= set(range(16)) and sum(map(len, shards.values())) == len(texts)
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())


def test_quality_scores(spark, small_dir, texts):
    rows = jobs.quality_scores(spark, small_dir).collect()
    assert {r.doc_id for r in rows} == set(texts)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and r.predicted == (r.score >= 0.7) for r in rows)


def test_documents_without_repeated_lines(spark, small_dir, texts):
    want = [(doc, n, dropped, hashlib.sha256(left.encode()).hexdigest()) for doc, n, dropped, left in plain_lines(list(texts.items()))]
    assert sorted(map(tuple, jobs.documents_without_repeated_lines(spark, small_dir).collect())) == want


def test_source_mix(spark, small_dir, texts):
    rows = jobs.source_mix(spark, small_dir).collect()
    source = {r.doc_id: r.source for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    taken, target = defaultdict(int), {}
    for r in rows:
        assert r.taken <= 3 * r["size"]
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert len(rows) == len(texts) and all(abs(taken[s] - t) <= 1 for s, t in target.items())


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of tokenizers")
def test_tokens_pieces_and_scores(spark, small_dir, texts):
    counted = jobs.document_token_counts(spark, small_dir).collect()
    assert {r.doc_id for r in counted} == set(texts) and all(r.over_limit == (r.n_tokens > 1024) and r.n_bytes == len(texts[r.doc_id].encode()) for r in counted)
    assert jobs.document_pieces(spark, small_dir).where("not restored").count() == 0
    scored = jobs.subword_scores(spark, small_dir).collect()
    assert all(r.score < 0 and r.base_score < 0 and r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 7 == 2) for r in scored)


def test_duplicates(spark, small_dir, texts):
    rows = jobs.near_duplicate_documents(spark, small_dir).collect()
    first = {}
    for doc, text in sorted(texts.items()):
        first.setdefault(text, doc)
    group = {r.doc_id: r.component_id for r in rows}
    assert set(group) == set(texts) and all(group[doc] == group[first[text]] for doc, text in texts.items() if text.split())
    vectors = jobs.vector_duplicates_by_cosine(spark, small_dir).collect()
    assert all(r.kept == (r.vec_id == r.component_id) for r in vectors)
