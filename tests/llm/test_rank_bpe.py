"""Rank-based BPE against the tiktoken library. All texts here are made up."""

import base64
import os
import random

import numpy as np
import pytest
import tiktoken

from loyalflow.llm import rank_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def content():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], rank_bpe.RANK_FILE), "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def library(content):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    signs = "aabcdeiost  \n\t'ß漢字éñ०९12,.;— 　\U0001f600\x1c\x00"
    odd = ["".join(rng.choice(signs) for _ in range(rng.randint(1, 400))) for _ in range(150)]
    words = [" ".join("".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(1, 140))) for _ in range(40)) for _ in range(20)]
    return [None, "", " ", "'s'll 'tis it's", "<|endoftext|>", "a" * 5000, "ab" * 700, " " * 3000 + "x", "é" * 600, "the " * 3, "the " * 3, *odd, *words]


def test_ids_equal_the_library(spark, texts, library):
    docs = spark.createDataFrame([(i if i % 9 else None, t, "clash", "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string, decoded string")
    got = rank_bpe.encode_decode(docs).collect()
    want = [(i if i % 9 else None, library.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(texts)]
    have = [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist(), bytes(r["decoded"])) for r in got]
    assert sorted(have, key=str) == sorted(want, key=str)
    assert all(r["n_tokens"] * 4 == len(r["ids"]) for r in got)
    assert rank_bpe.encode_decode(docs.limit(0)).count() == 0


def test_long_texts_are_encoded_in_sections(content, texts, library, monkeypatch):
    long = " ".join(t for t in texts if t)
    data = np.frombuffer(long.encode(), np.uint8)
    cuts = list(rank_bpe.sections(data, 500))
    assert len(cuts) > 20 and [a for a, _ in cuts[1:]] == [b for _, b in cuts[:-1]] and (cuts[0][0], cuts[-1][1]) == (0, len(data))
    assert list(rank_bpe.sections(np.full(2000, 97, np.uint8), 500)) == [(0, 2000)]
    monkeypatch.setattr(rank_bpe, "sections", lambda d: cuts)
    ids, at = rank_bpe.encoder(content).encode(data, np.array([0, len(data)]))
    assert ids.tolist() == library.encode_ordinary(long) and at.tolist() == [0, len(ids)]


def test_forgotten_words_are_encoded_again(content, library):
    ranks = rank_bpe.RankVocabulary(content)
    ranks.known = {str(i).encode(): i for i in range(rank_bpe.KNOWN_WORDS + 1)}
    data = np.frombuffer(b"unheard unheard words", np.uint8)
    assert ranks.encode(data, np.array([0, len(data)]))[0].tolist() == library.encode_ordinary("unheard unheard words")
    assert len(ranks.known) == 3


def test_digests_of_a_table(spark, scratch, texts, library):
    import hashlib
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    for r in rank_bpe.document_rank_tokens(spark, scratch).collect():
        ids = np.array(library.encode_ordinary(texts[r["doc_id"]] or ""), "<u4")
        assert (r["n_tokens"], r["ids_sha256"]) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert r["decoded_sha256"] == hashlib.sha256((texts[r["doc_id"]] or "").encode()).hexdigest()
