"""The corpus pipeline from end to end. All texts here are made up, secrets too."""

import random

import corpus_pipeline

CLASHING = ["ids", "decoded", "exact", "toxicity", "passages", "_row", "document"]


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdeos") for _ in range(rng.randint(2, 7))) for _ in range(n))


def test_all_stages_on_documents_with_clashing_columns(spark, scratch):
    rng = random.Random(11)
    item, copied, secret = prose(rng, 60), prose(rng, 200), "AKIA" + "Q7" * 8
    texts = [prose(rng, 80) for _ in range(300)]
    toxic = [f"{prose(rng, 8)} vile filthy scum vermin {prose(rng, 8)} vile scum filthy vermin" for _ in range(100)]
    odd = [copied, copied, copied + " end", f"{prose(rng, 50)} {item} {prose(rng, 50)}", f"{prose(rng, 40)} {secret}", None, "", "One"]
    everything = list(enumerate(texts + toxic + odd))
    schema = ", ".join(["doc_id long", "text string", *(f"{c} string" for c in CLASHING), "n_chars int"])
    spark.createDataFrame([(i, t, *(f"{c} {i}" for c in CLASHING), 0) for i, t in everything], schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i >= 300)) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    got = corpus_pipeline.run(spark, scratch)
    assert got.columns == ["doc_id", "text", *CLASHING, "n_chars", "ids_", "decoded_", "exact_"]
    rows = {r["doc_id"]: r for r in got.collect()}
    assert set(rows) == {*range(300), 400, 404, 405, 406, 407}  # no toxic document, copy or benchmark passage
    for i, r in rows.items():
        assert [r[c] for c in CLASHING] == [f"{c} {i}" for c in CLASHING]
        assert r["exact_"] and r["decoded_"] == (r["text"] or "") and r["n_chars"] == (None if r["text"] is None else len(r["text"]))
        assert i == 404 or r["text"] == dict(everything)[i]
    assert secret not in rows[404]["text"]
