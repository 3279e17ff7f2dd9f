"""The corpus jobs and the pipeline over a sample folder, against plain Python versions."""

from __future__ import annotations

import collections
import hashlib
import os
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from framewise.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def digest(spans):
    return hashlib.sha256(",".join(f"{k}:{s}:{e}" for k, s, e in spans).encode()).hexdigest()


def test_packed_sequences(spark, folder, texts):
    from tokenizers import Tokenizer

    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    coder.encode_special_tokens = True
    ids = {i: np.array([*coder.encode(t, add_special_tokens=False).ids, 0], "<u4") for i, t in texts.items()}
    pieces = collections.Counter()
    for r in jobs.packed_sequences(spark, folder).collect():
        own = ids[r["doc_id"]][r["start"]: r["start"] + r["length"]]
        assert len(own) == r["length"] and zlib.crc32(own.tobytes()) == r["ids_crc32"] and r["offset"] + r["length"] <= 2048
        pieces[r["doc_id"]] += r["length"]
    assert pieces == {i: len(v) for i, v in ids.items()}


def test_secret_spans(spark, data_root):
    folder = f"{data_root}/sf0.01"
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    kinds = {"assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 8),
             "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16), "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 32)}
    found = 0
    for r in jobs.secret_spans(spark, folder).collect():
        want = [(k, m.start(), m.end()) for k, (p, ok) in kinds.items() for m in re.finditer(p, texts[r["doc_id"]]) if ok(m)]
        want.sort(key=lambda x: (x[1], list(kinds).index(x[0])))
        assert r["base_sha256"] == digest(want) and [r[f"n_{k}"] for k in kinds] == [sum(w[0] == k for w in want) for k in kinds]
        found += len(want)
    assert found


def test_documents_by_quality_rules(spark, folder, texts):
    for r in jobs.documents_by_quality_rules(spark, folder).collect():
        words = WORD.findall(texts[r["doc_id"]])
        failed = len(words) < 50 or 100 * r["n_repeat_words"] > 50 * len(words)
        assert r["n_words"] == len(words) and r["base_failed"] == failed and not (failed and r["kept"])


def test_pipeline(spark, folder, texts):
    kept = {r["doc_id"] for r in jobs.documents_by_quality_rules(spark, folder).where("kept").collect()}
    packed = corpus_pipeline.run(spark, folder).collect()
    assert packed and {r["doc_id"] for r in packed} <= kept and len({r["doc_id"] for r in packed}) > len(kept) / 3
    used = collections.defaultdict(list)
    for r in packed:
        used[r["sequence_id"]].append((r["offset"], r["length"]))
    for own in used.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))] and sum(n for _, n in own) <= 2048
