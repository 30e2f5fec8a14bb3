"""Which words set the sources of a language apart, and how far its sources differ.

Every source's word counts are a column over the vocabulary of its language. Words with
equal counts in all sources are one row with a weight, and the rows are sorted, so that
equal counts stand together. Each column is then kept as runs. The divergence of two
sources is worked out once for each stretch in which both columns stay the same, and
multiplied by the number of words in it.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from driftline.llm.frames import broadcast_if_small
from driftline.llm.words import utf8

#: Documents of a language that a word must occur in.
LEAST_DOCS = 10
#: Most distinctive words reported for each source.
TOP = 10
#: Shares of a vocabulary are whole numbers of this part of one.
UNIT = 1_000_000_000
#: Distinct words that a task counts before it passes the counts on.
HELD = 1 << 18
#: Cells of a task's table of counts.
CELLS = 1 << 22
#: The groups are broadcast up to this many; each row holds a few numbers.
BROADCAST_GROUPS = 100_000

#: Words are runs of letters A to Z, in either case, and of characters beyond ASCII.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_COUNTS = "lang string, source string, term string, uses long, docs long"


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of every group's words; the empty word, with no uses, stands for the group itself."""
    uses: dict[tuple, Counter] = defaultdict(Counter)
    docs: dict[tuple, Counter] = defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in uses.items():
            terms = list(found)
            columns = [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                       pa.array(terms, pa.binary()).cast(pa.string()), pa.array(found.values(), pa.int64()),
                       pa.array([docs[lang, source][t] for t in terms], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "uses", "docs"])
        uses.clear()
        docs.clear()

    held = 0
    for batch in batches:
        for lang, source, text in zip(batch[0].to_pylist(), batch[1].to_pylist(), utf8(batch[2])):
            group, words = (lang, source), text.translate(_LETTERS).split()
            found = uses[group]
            held -= len(found)
            found[b""] += 0
            found.update(words)
            docs[group].update(set(words))
            held += len(found)
            if held > HELD:
                yield from counted()
                held = 0
    yield from counted()


def _share(uses: Column, size: Column, terms: Column) -> Column:
    """A word's smoothed share of a column in UNITs, at least 1; exact for any counts."""
    part = (uses + 2).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return 1 + F.call_function("div", part, (size + 2 * terms).cast("decimal(20,0)"))


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _runs(counts: np.ndarray, size: int, terms: int) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal counts start, and each run's share."""
    starts = np.flatnonzero(np.diff(counts, prepend=-1))
    values, place = np.unique(counts[starts], return_inverse=True)
    shares = [1 + UNIT * (int(n) + 2) // (size + 2 * terms) if terms else 1 for n in values]
    return starts, np.array(shares, np.int64)[place]


def _pair_sums(groups: dict[str, tuple[dict[str, int], list[int], int]]):
    """A function for ``mapInArrow`` that sums the distances of all sources of a language over its rows."""

    def add(total: np.ndarray, lang: str, rows: pa.RecordBatch) -> None:
        places, sizes, terms = groups[lang]
        lists = rows.column("counts")
        entries = lists.flatten()
        counts = np.zeros((len(sizes), rows.num_rows), np.int64)
        owner = np.repeat(np.arange(rows.num_rows), np.diff(lists.offsets.to_numpy()))
        counts[[places[s] for s in entries.field("source").to_pylist()], owner] = entries.field("uses").to_numpy()
        before = np.concatenate([[0], np.cumsum(rows.column("weight").to_numpy())])
        columns = [_runs(column, size, terms) for column, size in zip(counts, sizes)]
        for a, (starts_a, shares_a) in enumerate(columns):
            for b, (starts_b, shares_b) in enumerate(columns[:a]):
                starts = np.union1d(starts_a, starts_b)
                p = shares_a[np.searchsorted(starts_a, starts, "right") - 1]
                q = shares_b[np.searchsorted(starts_b, starts, "right") - 1]
                lengths = np.diff(before[np.append(starts, rows.num_rows)])
                total[a, b] += ((p - q) ** 2 // (p + q) * lengths).sum()

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            cuts = [0, *[i for i in range(1, len(langs)) if langs[i] != langs[i - 1]], len(langs)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                n = len(groups[langs[start]][1])
                total = totals.setdefault(langs[start], np.zeros((n, n), np.int64))
                step = max(1, CELLS // n)
                for at in range(start, end, step):
                    add(total, langs[start], batch.slice(at, min(step, end - at)))
        for lang, total in totals.items():
            names = pa.array(groups[lang][0], pa.string())
            a, b = np.tril_indices(len(names), -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(a), pa.string()), names.take(pa.array(a)), names.take(pa.array(b)), pa.array(total[a, b])],
                ["lang", "source", "item", "value"])

    return sums


def audit_sources(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                  least_docs: int = LEAST_DOCS, top: int = TOP) -> DataFrame:
    """How far apart the sources of each language are, and the words that mark each source.

    Columns: ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part
    ``pair`` has every other source of the language with the sum of both sources'
    distances over the vocabulary. Part ``term`` has up to ``top`` words that the source
    uses more than its language does. A word's distance is (p - q)^2 / (p + q) of its
    shares, rounded down. The vocabulary of a language is the words in at least
    ``least_docs`` of its documents; without any, pairs have the value 0.

    Null texts, languages and sources count as empty. Repeated rows count each time. An
    empty table gives an empty result. Only a row per source reaches the Spark driver;
    the result has a row per pair of them.
    """
    plain = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (lang, source, text)])
    # One shuffle serves both groupings, and tasks have already added up what they saw.
    counts = plain.mapInArrow(_count_words, _COUNTS).repartition("lang", "term")
    counts = counts.groupBy("lang", "term", "source").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs"))
    terms = counts.groupBy("lang", "term").agg(
        F.sum("uses").alias("lang_uses"), F.sum("docs").alias("docs"),
        F.sort_array(F.collect_list(F.struct("source", "uses"))).alias("counts"),
    ).where((F.col("docs") >= least_docs) | (F.col("term") == "")).drop("docs").checkpoint()

    listed = terms.select("lang", "term", "lang_uses", F.inline("counts"))
    langs = terms.groupBy("lang").agg(F.count_if(F.col("term") != "").alias("terms"), F.sum("lang_uses").alias("lang_size"))
    groups = listed.groupBy("lang", "source").agg(F.sum("uses").alias("size")).join(langs, "lang").checkpoint()

    known: dict[str, tuple[dict[str, int], list[int], int]] = {}
    for row in groups.toLocalIterator():
        places, sizes, _ = known.setdefault(row.lang, ({}, [], row.terms))
        places[row.source] = len(places)
        sizes.append(row["size"])

    weight = F.count_if(F.col("term") != "").alias("weight")
    alike = terms.groupBy("lang", "counts").agg(weight)
    alike = alike.repartitionByRange("lang", "counts").sortWithinPartitions("lang", "counts")
    half = alike.mapInArrow(_pair_sums(known), "lang string, source string, item string, value long")
    half = half.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = half.select("lang", F.inline(F.array(F.struct("source", "item", "value"), F.struct(
        F.col("item").alias("source"), F.col("source").alias("item"), "value"))))

    own = listed.where("term <> '' AND uses > 0").join(broadcast_if_small(groups, BROADCAST_GROUPS), ["lang", "source"])
    own = own.select("lang", "source", F.col("term").alias("item"),
                     _share(F.col("uses"), F.col("size"), F.col("terms")).alias("p"),
                     _share(F.col("lang_uses"), F.col("lang_size"), F.col("terms")).alias("q"))
    own = own.where("p > q").select("lang", "source", "item", _distance(F.col("p"), F.col("q")).alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank)
    return ranked(pairs, "pair").unionByName(ranked(own, "term").where(F.col("rank") <= top))
