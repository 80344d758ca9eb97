"""How the vocabulary of each source of a corpus differs from other sources and from its whole language.

Every source gets smoothed term shares, and two sources differ by the sum, over all terms, of the squared gap
of shares over the other's share. Most terms occur in few sources, so the sum starts from the value
that absent terms would give and is corrected:

1. Counting. Tasks count terms for whole batches of texts at once; Spark adds the counts up.
2. One row a term holds the sources that use it, in order, with their shares. Tasks insert these rows into
   prefix trees (frequent-pattern trees). Rows that start with the same sources and shares have a common path,
   and each node knows how many terms pass through it.
3. Each node corrects the pairs of its source and the source of every node above it, once for all
   terms that share the path. What a source alone adds follows from how many terms have each share in it.

All arithmetic is in whole numbers, so results are exact and do not depend on how rows are dealt out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loyalflow.llm import textarrays as ta
from loyalflow.session import cut_lineage, sized_broadcast

SCALE = 1_000_000_000  # shares are counted in such parts
MIN_DOCS = 3  # documents of a language that a term must occur in
TOP_TERMS = 200  # reported for each source
TREE_ROWS = 1 << 16  # terms in one tree
_IN_TERM = np.zeros(256, bool)
_IN_TERM[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term of each (lang, source) in a batch of texts; one row without a term for each pair."""
    for batch in ta.batches(batches, 2):
        pairs = pa.StructArray.from_arrays([batch.column(0), batch.column(1)], ["lang", "source"])
        seen: dict[tuple[str, str], int] = {}
        group = np.array([seen.setdefault((p["lang"], p["source"]), len(seen)) for p in pairs.to_pylist()], np.int64)
        data, offsets = ta.text_bytes(batch.column(2))
        inside = _IN_TERM[data]
        begin = inside.copy()
        begin[1:] &= ~inside[:-1]
        heads = offsets[:-1][offsets[:-1] < offsets[1:]]
        begin[heads] = inside[heads]
        starts = np.flatnonzero(begin)
        letters = ta.lower_ascii(data[inside])
        bounds = np.append(np.cumsum(inside)[starts] - 1, len(letters)) if len(starts) else np.zeros(1, np.int64)
        terms = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(letters)]).dictionary_encode()
        doc = np.searchsorted(offsets, starts, side="right") - 1
        size = max(1, len(terms.dictionary))
        in_doc, n = np.unique(doc * size + terms.indices.to_numpy(), return_counts=True)  # once for each term of a document
        key, where = np.unique(group[in_doc // size] * size + in_doc % size, return_inverse=True)
        total, docs = np.zeros(len(key), np.int64), np.bincount(where, minlength=len(key)).astype(np.int64)
        np.add.at(total, where, n)
        names = list(seen)
        of = np.concatenate((key // size, np.arange(len(names))))
        none = pa.nulls(len(names), pa.large_string())
        yield pa.RecordBatch.from_arrays([
            pa.array([n[0] for n in names], pa.string()).take(pa.array(of)), pa.array([n[1] for n in names], pa.string()).take(pa.array(of)),
            pa.concat_arrays([terms.dictionary.take(pa.array(key % size)), none]).cast(pa.string()),
            pa.array(np.concatenate((total, np.zeros(len(names), np.int64)))), pa.array(np.concatenate((docs, np.zeros(len(names), np.int64)))),
        ], ["lang", "source", "term", "n", "docs"])


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _tree_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What pairs of sources that both use a term add to their sums, beyond what each adds alone."""
    for big in batches:
        for at in range(0, big.num_rows, TREE_ROWS):
            batch = big.slice(at, TREE_ROWS)
            lang = batch.column(0).dictionary_encode()
            cells, sizes = batch.column(1).flatten(), batch.column(1).value_lengths().to_numpy()
            source = cells.field(0).dictionary_encode()
            share, absent = (cells.field(i).to_numpy() for i in (1, 2))
            names = max(1, len(source.dictionary))
            # Equal cells get equal numbers; a node is its parent and a cell.
            cell = np.unique(np.stack((source.indices.to_numpy().astype(np.int64), share, absent)), axis=1, return_inverse=True)
            (of, share, absent), cell = cell[0], cell[1].ravel()
            first = np.cumsum(sizes) - sizes
            node = lang.indices.to_numpy().astype(np.int64)  # of each row, at the level above
            top = np.arange(len(lang.dictionary))
            path = np.zeros((0, len(top)), np.int64)  # cells from the root to each node of the level
            root = top
            pair, value = np.zeros(0, np.int64), np.zeros(0, np.int64)
            live = np.arange(len(sizes))
            for depth in range(int(sizes.max(initial=0))):
                stay = sizes[live] > depth
                live, node = live[stay], node[stay]
                made, node, terms = np.unique(node * len(of) + cell[first[live] + depth], return_inverse=True, return_counts=True)
                above, own = made // len(of), made % len(of)
                root, path = root[above], path[:, above]
                q, q0 = share[own], absent[own]
                pairs, values = [pair], [value]
                for ancestor in path:
                    p, p0 = share[ancestor], absent[ancestor]
                    for a, b, x, x0, y, y0 in ((ancestor, own, p, p0, q, q0), (own, ancestor, q, q0, p, p0)):
                        pairs.append((root * names + of[a]) * names + of[b])
                        values.append(terms * (gap(x, y) - gap(x, y0) - gap(x0, y) + gap(x0, y0)))
                path = np.vstack((path, own))
                pair, where = np.unique(np.concatenate(pairs), return_inverse=True)
                value = np.zeros(len(pair), np.int64)
                np.add.at(value, where, np.concatenate(values))
            yield pa.RecordBatch.from_arrays([
                lang.dictionary.take(pa.array(pair // names ** 2)), source.dictionary.take(pa.array(pair // names % names)),
                source.dictionary.take(pa.array(pair % names)), pa.array(value),
            ], ["lang", "source", "item", "value"])


def _share(n: str, total: str) -> Column:
    """Smoothed share of a term, in whole parts; decimals hold counts of any size."""
    return F.expr(f"1 + (cast({SCALE} as decimal(19, 0)) * cast({n} + 1 as decimal(18, 0))) div cast({total} + terms as decimal(19, 0))")


def _gap(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div {q}")


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """Distance of every source from the other sources of its language, and the terms that set it apart.

    Returns lang, source, part, item, value and rank. In part ``pair`` the item is another source; in
    part ``term`` it is a term that the source uses more than its language does, for the first ``top`` ones. Ranks
    start at 1 with the highest value; equal values are ordered by item.

    Terms are runs of letters and non-ASCII characters, in lower case for A to Z, that occur in at least
    ``min_docs`` documents of the language. Null texts, languages and sources count as empty strings. A source
    without terms is compared like any other. Repeated rows count each.
    """
    chosen = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))])
    counts = cut_lineage(chosen.mapInArrow(_counts, "lang string, source string, term string, n long, docs long")
                         .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    terms = cut_lineage(counts.where("term is not null").groupBy("lang", "term")
                        .agg(F.sum("n").alias("in_lang"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("cells"))
                        .where(F.col("docs") >= min_docs).drop("docs"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
    cells = terms.select("lang", "term", "in_lang", F.explode("cells").alias("cell")).select("lang", "term", "in_lang", "cell.*")
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (counts.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
              .na.fill(0, ["total", "terms", "lang_total"]))
    # Share of an absent term; without any terms there is nothing to share.
    groups = cut_lineage(groups.withColumn("absent", F.when(F.col("terms") > 0, _share("0", "total")).otherwise(1)))
    known = sized_broadcast(groups)
    cells = cells.join(known, ["lang", "source"]).withColumn("share", _share("n", "total"))

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    own = (cells.withColumn("usual", _share("in_lang", "lang_total")).where("share > usual")
           .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _gap("share", "usual").alias("value"))
           .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top))

    other = sized_broadcast(groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("other")))
    pairs = groups.join(other, "lang").where("source <> item").select("lang", "source", "item", (F.col("terms") * _gap("absent", "other")).alias("value"))
    levels = cells.groupBy("lang", "source", "share", "absent").agg(F.count("*").alias("times")).join(other, "lang").where("source <> item")
    alone = levels.select("lang", F.explode(F.array(
        F.struct("source", "item", (F.col("times") * (_gap("share", "other") - _gap("absent", "other"))).alias("value")),
        F.struct(F.col("item").alias("source"), F.col("source").alias("item"), (F.col("times") * (_gap("other", "share") - _gap("other", "absent"))).alias("value")),
    )).alias("r")).select("lang", "r.*")
    rows = cells.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("source", "share", "absent"))).alias("cells"))
    both = rows.select("lang", "cells").mapInArrow(_tree_corrections, "lang string, source string, item string, value long")
    apart = (pairs.unionByName(alone).unionByName(both).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn("rank", F.row_number().over(ranked)))
    return apart.unionByName(own)


def document_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """Divergence audit of all sources of the ``documents`` table."""
    return source_divergence(spark.read.parquet(f"{tables}/documents.parquet"))
