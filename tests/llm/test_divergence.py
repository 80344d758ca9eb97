"""Source divergence against a brute-force version. All texts here are made up."""

import random
import re
from collections import Counter, defaultdict

from loyalflow.llm import divergence


def brute_force(rows):
    docs = [((l or ""), (s or ""), [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", t or "")]) for t, l, s, *_ in rows]
    out = set()
    for lang in {d[0] for d in docs}:
        seen, groups, whole = Counter(), defaultdict(Counter), Counter()
        for l, s, words in docs:
            if l == lang:
                seen.update(set(words))
                groups[s].update(words)
                whole.update(words)
        kept = [t for t, n in seen.items() if n >= 3]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 1000000000 * (counts[t] + 1) // (total + len(kept)) for t in kept}

        p, usual, f = {s: shares(c) for s, c in groups.items()}, shares(whole), lambda a, b: (a - b) ** 2 // b
        for s in groups:
            pairs = [(-sum(f(p[s][t], p[o][t]) for t in kept), o.encode()) for o in groups if o != s]
            terms = [(-f(p[s][t], usual[t]), t.encode()) for t in kept if groups[s][t] and p[s][t] > usual[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:200])):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return out


def test_divergence_matches_brute_force(spark):
    rng = random.Random(6)
    words = [f"{a}{b}{c}" for a in "aBcdé漢" for b in "eiO" for c in "xyzW"] + ["Über", "\U0001f600"]
    prose = lambda n: "".join(rng.choice(words[:rng.randint(2, len(words))]) + rng.choice([" ", "-", "3", "\n", "\x7f"]) for _ in range(n))
    rows = [(prose(rng.randint(0, 60)), rng.choice(["en", "de"]), f"s{rng.randrange(5)}", 7, "clash") for _ in range(200)]
    rows += [("", "en", "empty", 7, ""), (None, "en", None, 7, ""), ("rare words only", "en", "rare", 7, ""), ("one", None, None, 7, ""), ("two", None, "b", 7, ""), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "text string, lang string, source string, n long, term string")
    got = divergence.source_divergence(docs.repartition(4)).collect()
    want = brute_force(rows)
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_term_rows_with_a_common_start_share_nodes():
    """Corrections of many equal rows are those of one row, as often as it occurs."""
    import pyarrow as pa
    cell = lambda s, share: {"source": s, "share": share, "absent": 5}
    kind = pa.list_(pa.struct([("source", pa.string()), ("share", pa.int64()), ("absent", pa.int64())]))

    def corrections(rows):
        batch = pa.RecordBatch.from_arrays([pa.array(["en"] * len(rows)), pa.array(rows, kind)], ["lang", "cells"])
        return {(a, b): v for out in divergence._tree_corrections(iter([batch])) for _, a, b, v in zip(*(c.to_pylist() for c in out.columns))}

    row = [cell("a", 90), cell("b", 40), cell("c", 70)]
    once, often = corrections([row]), corrections([row] * 8)
    assert len(once) == 6 and often == {pair: 8 * value for pair, value in once.items()}
