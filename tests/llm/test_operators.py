"""Corpus operators against brute force, round trips and held-out accuracy. All texts here are made up."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from loyalflow.llm import bpe, decontaminate, fingerprint, langid, neardup, quality, secrets, substrings, toxicity
from loyalflow.llm import textarrays as ta

SCHEMA = "doc_id long, text string, lang string, key string, label int, ids string"


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdeos") for _ in range(rng.randint(1, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    """Random texts with exact and near copies, shared passages, and odd rows."""
    rng = random.Random(5)
    texts = [prose(rng, rng.randint(3, 300)) for _ in range(40)]
    passage = prose(rng, 110)
    texts += [texts[30]] * 5 + [None, "", "   ", "\n", "one", "One", "é" * 900, "a" * 900]
    texts += [prose(rng, 20) + passage + prose(rng, 30) for _ in range(6)] + [passage[3:]]
    base = prose(rng, 200).split()
    for k in range(8):
        words = list(base)
        for _ in range(k):
            words[rng.randrange(len(words))] = f"edit{rng.random()}"
        texts.append(" ".join(words))
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame([(i, t, "xx", "clash", None, "clash") for i, t in corpus], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_key(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_repeated_substrings_match_brute_force(docs, nothing, corpus):
    raw = {i: (t or "").encode() for i, t in corpus}
    n = substrings.LENGTH
    seen = {}
    for i, b in raw.items():
        for p in range(len(b) - n + 1):
            seen[b[p:p + n]] = seen.get(b[p:p + n], 0) + 1
    got = by_key(substrings.remove_repeats(docs))
    for i, b in raw.items():
        gone = np.zeros(len(b), bool)
        for p in range(len(b) - n + 1):
            if seen[b[p:p + n]] > 1:
                gone[p:p + n] = True
        kept = bytes(c for c, g in zip(b, gone) if not g)
        assert (got[i]["n_removed"], got[i]["n_spans"], got[i]["kept_sha256"]) == (gone.sum(), len(ta.runs(gone)[0]), hashlib.sha256(kept).hexdigest())
    assert substrings.remove_repeats(nothing).count() == 0


def test_repeats_shared_with_a_text_without_id(spark):
    rng = random.Random(8)
    passage = prose(rng, 200)[:substrings.LENGTH]
    docs = spark.createDataFrame([(None, "<" + passage + ">"), (1, "(" + passage + ")"), (None, prose(rng, 200))], "doc_id long, text string")
    assert sorted(r["n_removed"] for r in substrings.remove_repeats(docs).collect()) == [0, len(passage), len(passage)]


def test_front_coding_round_trip():
    names = np.sort(np.random.default_rng(1).integers(0, 1 << 63, 5000, dtype=np.uint64) >> np.uint64(20))
    assert (substrings.decoded(substrings.front_coded(names)) == names).all()


def test_near_duplicates_match_all_pairs(docs, nothing, corpus):
    sets = {}
    for i, t in corpus:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = by_key(neardup.near_duplicates(docs))
    assert {i: (r["component_id"], r["n_shingles"]) for i, r in got.items()} == {i: (root[i], len(sets[i])) for i in sets}
    assert neardup.near_duplicates(nothing).count() == 0


def test_parity_bits_never_differ_more_than_the_sets():
    rng = np.random.default_rng(9)
    sets = [np.unique(rng.integers(0, 400, n).astype(np.uint64)) for n in (0, 1, 50, 300, 300)]
    bits = np.unpackbits(neardup.parities(np.concatenate(sets), np.cumsum([0, *map(len, sets)])).view(np.uint8), axis=1)
    for a, x in zip(sets, bits):
        for b, y in zip(sets, bits):
            assert len(np.setxor1d(a, b)) * 0.5 <= (x != y).sum() <= len(np.setxor1d(a, b))


def test_near_duplicates_follow_the_limit(spark):
    assert neardup.layout(85) == (44, 7)
    words = [f"w{i}" for i in range(104)]
    pair = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:86]))], "doc_id long, text string")  # 82 of 100 shingles
    small = spark.createDataFrame([(1, "a b c d e f g h i"), (2, "a b c d e f g h")], "doc_id long, text string")  # 4 of 5
    for docs in (pair, small):
        assert neardup.near_duplicates(docs).where("kept").count() == 2
        assert neardup.near_duplicates(docs, percent=80).where("kept").count() == 1
        assert corpus_pipeline.drop_near_duplicates(spark, docs, "").count() == 1


@pytest.fixture(scope="module")
def vocabulary_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)


def test_bpe_equals_library(vocabulary_file):
    library = Tokenizer.from_file(vocabulary_file)
    with open(vocabulary_file, encoding="utf-8") as f:
        own = bpe.Vocabulary(f.read())
    rng = random.Random(2)
    signs = list("aaaabesthingrld'' \n\n  .,!?0123é  😀中<|>\x1c\x85٣") + ["<|endoftext|>", "'ll", "the"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 60))) for _ in range(3000)] + ["", "x" * 3000, "ab" * 700]
    ids, at = own.encode(*ta.text_bytes(pa.array(texts)))
    for t, a, b, e in zip(texts, at, at[1:], library.encode_batch(texts, add_special_tokens=False)):
        assert ids[a:b].tolist() == e.ids
        assert own.decode(ids[a:b]) == library.decode(e.ids, skip_special_tokens=False)


def test_encode_keeps_odd_rows(docs, nothing, corpus):
    got = by_key(bpe.encode_decode(docs))
    assert all(got[i]["decoded"] == (t or "") for i, t in corpus)
    assert bpe.encode_decode(nothing).count() == 0


def test_fingerprints_follow_edits(docs, nothing, corpus):
    got = by_key(fingerprint.edit_comparison(docs))
    texts = [t or "" for _, t in corpus]
    for i, t in enumerate(texts):
        cut = len(t) // 4
        edited = t[:len(t) - cut] + texts[(i + 1) % len(texts)][:cut]
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[i]["near_next"] <= 1
    assert len({r["fingerprint"] for r in got.values()}) == len(set(texts))
    assert fingerprint.edit_comparison(nothing).count() == 0


def test_fingerprints_add_up():
    of = lambda *t: fingerprint.packed(*fingerprint.vectors(*ta.text_bytes(pa.array(t))))
    a, b, both, turned = of("one two", "three four five", "one two\nthree four five", "three four five\none two")
    assert both == turned == fingerprint.combine(a, b)
    assert fingerprint.combine(both, b, -1) == a


def test_secrets():
    # Made-up credentials.
    key = "aB3dE5fG7hJ9kL1mN3pQ5"
    alone = f"see {key} here"
    joined = f"user=carol {key} https://db.example.org/x"
    assert secrets.spans(alone) == ([], [])
    assert [k for *_, k in secrets.spans(joined)[1]] == ["login", "key", "endpoint"]
    text = 'Token = "abc" PASSWORD: hunter22 AKIA' + "A" * 16 + " " + "0a" * 12
    assert [(text[a:b], k) for a, b, k in secrets.base_spans(text)] == [("PASSWORD: hunter22", "assign"), ("AKIA" + "A" * 16, "access"), ("0a" * 12, "hex")]
    assert secrets.redacted("x password=hunter22 y", secrets.base_spans("x password=hunter22 y")) == "x <assign> y"


def test_all_parts_of_a_credential_are_reported():
    # Made-up credentials.
    key = "aB3dE5fG7hJ9kL1mN3pQ5"
    parts = [f"{kind}{i}" for i in range(4) for kind in ("user=carol", "https://db.example.org/x")]
    text = " ".join([*parts, key])
    assert [text[a:b] for a, b, _ in secrets.spans(text)[1]] == [*parts, key]
    for gap in (secrets.SCOPE, secrets.SCOPE + 1):
        for text in (f"10.0.0.1{' ' * gap}{key} user=carol", f"user=carol {key}{' ' * gap}10.0.0.1"):
            assert len(secrets.spans(text)[1]) == (3 if gap == secrets.SCOPE else 0)


def test_long_keys_are_linked():
    # Made-up credentials.
    for size in (15, 16, 128, 129, 5000):
        key = ("aB3" * size)[:size]
        found = [x for *x, kind in secrets.spans(f"user=carol {key} https://db.example.org/x")[1] if kind == "key"]
        assert found == ([[11, 11 + size]] if size >= 16 else [])


def test_redaction_keeps_rows_and_columns(docs, nothing):
    assert secrets.redact(docs).schema == docs.schema and secrets.redact(docs).where("text is null").count() == 1
    assert secrets.redact(nothing).count() == secrets.scan(nothing).count() == 0


def test_contamination(spark, docs, nothing):
    rng = random.Random(9)
    items = [(i, prose(rng, 50)) for i in range(5)] + [(9, None), (10, "")]
    edited = list(items[1][1])
    edited[30], edited[90] = "#", "##"
    rows = [(1, "Start. " + items[0][1].upper().replace(" ", "\n") + " end"), (2, "".join(edited)), (3, prose(rng, 400)), (4, None), (5, items[2][1][40:210])]
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), bench)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(1, 0), (2, 1), (5, 2)}
    assert decontaminate.contaminated(nothing, bench).count() == decontaminate.contaminated(docs, bench.limit(0)).count() == 0


def test_excerpts_are_found_wherever_they_start():
    rng = random.Random(12)
    item, size = prose(rng, 80), decontaminate.PASSAGE
    known = decontaminate.index([(7, item)])
    for a in range(len(item) - size + 1):
        around = prose(rng, 30) + "#", "#" + prose(rng, 30)
        found = decontaminate.matches(known, *ta.text_bytes(pa.array([prose(rng, 50), around[0] + item[a:a + size] + around[1]])))
        assert {(doc, number) for doc, number, *_ in found.tolist()} == {(1, 7)}, a


def test_pipeline_drops_rows_without_an_id_of_their_own(spark, scratch):
    rng = random.Random(21)
    item, copied, other = prose(rng, 60), prose(rng, 200), prose(rng, 200)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, copied), (None, copied + " end"), (8, copied), (5, copied), (5, copied), (None, other), (None, other), (None, None), (None, "x " + item), (4, "y y " + item[::-1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r["doc_id"], r["text"]) for r in corpus_pipeline.drop_near_duplicates(spark, docs, scratch).collect()]
    assert sorted(kept, key=str) == sorted([(5, copied), (None, other), *rows[7:]], key=str)
    clean = [(r["doc_id"], r["text"]) for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch).collect()]
    assert sorted(clean, key=str) == sorted([*rows[:8], rows[9]], key=str)


def test_segments_match_brute_force():
    rng = random.Random(4)
    for _ in range(200):
        score = [rng.choice([-0.5, -0.5, 1.0, 2.0]) for _ in range(rng.randint(1, 25))]
        hits = [i for i, s in enumerate(score) if s > 0]
        got = toxicity.segments(hits, [score[i] for i in hits], -0.5)
        best = max((sum(score[a:b]) for a in range(len(score)) for b in range(a + 1, len(score) + 1)), default=0)
        assert not hits or max(s for *_, s in got) == pytest.approx(best)
        assert all(sum(score[a:b + 1]) == pytest.approx(s) for a, b, s in got)
        assert all(x[1] < y[0] for x, y in zip(got, got[1:]))


@pytest.mark.parametrize("fitted", [toxicity, quality])
def test_classifiers_without_labels(spark, docs, fitted):
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert fitted.score(docs, fitted.fit(docs, labels)).count() == docs.count()


def test_held_out_accuracy(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    right = lambda df, column: df.join(labels, "doc_id").where("held_out").agg(F.avg((F.col("predicted") == F.col(column)).cast("int"))).first()[0]
    assert right(quality.document_quality(spark, tables), "quality") > 0.97
    assert right(toxicity.document_toxicity(spark, tables), "toxic") > 0.97
    named = langid.document_languages(spark, tables).join(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert named.where("held_out").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.98
