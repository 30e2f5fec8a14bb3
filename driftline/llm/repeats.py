"""Removal of long passages that occur elsewhere in the corpus.

The corpus is read as a sparse De Bruijn graph. An edge is a word k-mer that is the
smallest of some window of ``size`` words, so equal windows always pass through the
same edge. Around each edge lies a path: the stretch of all windows that pass through
it. Spark joins compact the graph:

- an edge met once cannot lie in a repeated window and is dropped;
- an edge whose occurrences all have the same path does not branch, so the whole path
  is repeated, however many copies there are;
- only at branching edges are single windows compared, at their place in the source.

Roughly one word in fifteen starts an edge, so the graph is far smaller than the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from driftline.llm.frames import unused
from driftline.llm.words import Stretches, covered, hashes, utf8

#: Words of a passage that counts as repeated.
PASSAGE = 35
#: Words of an edge.
EDGE = 8
#: Low bits of an edge's rank that hold its position, which settles ties leftmost first.
_PLACE = np.uint64((1 << 26) - 1)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    reach, lows = 1, values
    while reach < width:
        step = min(reach, width - reach)
        lows = np.minimum(lows[:-step], lows[step:])
        reach += step
    return lows


class Paths:
    """The paths of one text: edge, path hash, and the windows (first, last + 1) through the edge."""

    def __init__(self, text: bytes | None, size: int):
        self.words = (text or b"").split()
        self.stretches = Stretches(hashes(self.words))
        self.size = size
        edges = self.stretches.windows(EDGE)
        if len(self.words) < size:
            self.first = self.last = np.zeros(0, np.int64)
            self.edges = self.paths = edges[:0]
            return
        ranks = (edges & ~_PLACE) | (np.arange(len(edges), dtype=np.uint64) & _PLACE)
        chosen = _lowest(ranks, size - EDGE + 1)
        turns = np.flatnonzero(chosen[1:] != chosen[:-1]) + 1
        self.first = np.concatenate([[0], turns])
        self.last = np.concatenate([turns, [len(chosen)]])
        # The edge lies at the next position after the window's start that has these low bits.
        low = (chosen[self.first] & _PLACE).astype(np.int64)
        self.edges = edges[self.first + ((low - self.first) & int(_PLACE))]
        self.paths = self.stretches.between(self.first, self.last - 1 + size)

    def windows(self, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of all windows on the paths selected by the mask ``of``."""
        first, count = self.first[of], (self.last - self.first)[of]
        starts = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        return starts, self.stretches.between(starts, starts + self.size)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _among(values: np.ndarray, wanted: list[int] | None) -> np.ndarray:
    return np.isin(values.view(np.int64), np.array(wanted or [], np.int64))


def _rows(batches: Iterator[pa.RecordBatch], names: tuple[str, ...], of) -> Iterator[pa.RecordBatch]:
    """One output batch per input batch; ``of(text, *lists)`` gives the arrays of a document's rows."""
    for batch in batches:
        docs, found = [], []
        for i, (text, *lists) in enumerate(zip(utf8(batch.column(1)), *[c.to_pylist() for c in batch.columns[2:]])):
            if len((arrays := of(text, *lists))[0]):
                docs.append(np.full(len(arrays[0]), i))
                found.append(arrays)
        if found:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.concatenate(docs))), *[_signed(np.concatenate(a)) for a in zip(*found)]], names)


def _repeated(rows: DataFrame, key: str, **also: Column) -> DataFrame:
    """The rows whose ``key`` occurs more than once, with the aggregates ``also`` of the key."""
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("times"), *[c.alias(n) for n, c in also.items()])
    return rows.join(counts.where("times > 1"), key)


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = PASSAGE) -> DataFrame:
    """Append ``n_words``, ``removed`` and ``kept_text`` to every document.

    A word is removed when it lies in a window of ``size`` words that also starts
    anywhere else, in the same document or another. Every occurrence goes, the first
    included. ``removed`` lists the removed stretches as ``start`` and ``end`` (word
    numbers from 0, end exclusive); ``kept_text`` has the other words joined by one
    space. Null and empty texts have no words and an empty ``kept_text``. Repeated rows
    repeat each other's passages, so their passages go. Rows may share a ``doc_id`` or
    have none: passages are matched by content.
    """
    if size < EDGE:
        raise ValueError(f"size must be at least {EDGE}")
    texts = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    kind = texts.schema["doc"].dataType.simpleString()

    def edges_of(value: bytes | None) -> tuple[np.ndarray, ...]:
        paths = Paths(value, size)
        return paths.edges, paths.paths

    edges = texts.mapInArrow(lambda b: _rows(b, ("doc", "edge", "path"), edges_of), f"doc {kind}, edge long, path long")
    met_again = _repeated(edges, "edge", straight=F.min("path") == F.max("path"))
    paths = met_again.groupBy("doc").agg(
        F.collect_set(F.when(F.col("straight"), F.col("path"))).alias("straight"),
        F.collect_set(F.when(~F.col("straight"), F.col("path"))).alias("branching")).checkpoint()

    def windows_of(value: bytes | None, branching: list[int] | None) -> tuple[np.ndarray, ...]:
        if not branching:
            return (np.zeros(0, np.uint64),)
        found = Paths(value, size)
        return (found.windows(_among(found.paths, branching))[1],)

    # Both joins with the texts have the same shuffle of the texts, which Spark runs once.
    straight, branching, again, cut = unused(docs, "straight", "branching", "again", "cut")
    placed = _with_lists(docs, doc_id, paths.toDF("doc", straight, branching))
    windows = placed.select(doc_id, text, branching).mapInArrow(
        lambda b: _rows(b, ("doc", "window"), windows_of), f"doc {kind}, window long")
    windows = _repeated(windows, "window").groupBy("doc").agg(F.collect_set("window").alias(again))
    result = "struct<n_words:long,removed:array<struct<start:long,end:long>>,kept_text:string>"
    cutting = F.arrow_udf(lambda *columns: _cut(size, *columns), result).asNondeterministic()
    rows = _with_lists(placed, doc_id, windows).withColumn(cut, cutting(text, straight, branching, again))
    added = ("n_words", "removed", "kept_text")
    return rows.select(*[c for c in docs.columns if c not in added], *[F.col(cut)[name].alias(name) for name in added])


def _with_lists(docs: DataFrame, doc_id: str, lists: DataFrame) -> DataFrame:
    """Join per-document lists, keyed by their column ``doc``, to the documents; null ids match."""
    return docs.join(lists, docs[doc_id].eqNullSafe(lists["doc"]), "left").drop(lists["doc"])


def _cut(size: int, texts: pa.Array, *lists: pa.Array) -> pa.Array:
    """The words, removed stretches and remaining text of each document."""
    rows = []
    for text, straight, branching, again in zip(utf8(texts), *[column.to_pylist() for column in lists]):
        if not straight and not again:
            words = (text or b"").split()
            rows.append((len(words), [], b" ".join(words).decode()))
            continue
        found = Paths(text, size)
        starts, windows = found.windows(_among(found.paths, branching))
        gone = covered(np.concatenate([found.windows(_among(found.paths, straight))[0], starts[_among(windows, again)]]),
                       size, len(found.words))
        turns = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2).tolist()
        kept = b" ".join([word for word, g in zip(found.words, gone.tolist()) if not g])
        rows.append((len(found.words), [{"start": a, "end": b} for a, b in turns], kept.decode()))
    counts, removed, kept = zip(*rows) if rows else ((), (), ())
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(removed, spans), pa.array(kept, pa.string())],
                                      ["n_words", "removed", "kept_text"])
