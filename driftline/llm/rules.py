"""Quality rules whose thresholds follow the corpus.

Text measures are summarised per language and source in mergeable quantile sketches.
A document fails when a measure lies far outside the quartiles of its own group, so one
rule set serves prose, tables and languages with different habits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from driftline.llm.frames import boxed, broadcast_if_small, unboxed
from driftline.llm.words import Stretches, covered, hashes, repeated, utf8

#: Text measures added by ``text_measures``.
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Shares compared with the corpus: numerator, denominator, and what is added to each. The
#: additions stand for text that every document is given first, so that a stray symbol or
#: the chance of a short text weighs little and the shares of most documents differ.
SHARES = {
    "symbols": ("n_symbols", "word_chars", 5, 1000),
    "repeats": ("n_repeat_words", "n_words", 30, 100),
    "dup_lines": ("n_dup_lines", "n_lines", 2, 6),
    "length": ("word_chars", "n_words", 500, 100),
}
#: The share that can also be too small: characters per word.
TWO_SIDED = "length"
#: Thresholds lie this many interquartile ranges outside the quartiles.
FENCE = 3.0
#: A group's quartiles count as much as those of the wider group when it has this many documents.
PRIOR = 10
#: Thresholds are broadcast up to this many groups; each row holds a few numbers.
BROADCAST_GROUPS = 50_000
#: Base rules: fewest words, and the largest percentage of words in repeated 3-word windows.
LEAST_WORDS, MOST_REPEATS = 50, 50

_SYMBOLS = b"#*$%&|<>"
_MEASURED = (*MEASURES, "n_lines")


def _measure(text: bytes | None) -> tuple[int, ...]:
    data = text or b""
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    windows = Stretches(hashes(words)).windows(3)
    again = repeated(windows)
    n_repeat_words = covered(np.flatnonzero(np.isin(windows, again)), 3, len(words)).sum() if len(again) else 0
    return (len(words), len(b"".join(words).decode()), len(data) - len(data.translate(None, _SYMBOLS)),
            len(lines) - len(set(lines)), int(n_repeat_words), len(lines))


def _measures(texts: pa.Array) -> pa.Array:
    values = np.array([_measure(t) for t in utf8(texts)], np.int64).reshape(-1, len(_MEASURED))
    return pa.StructArray.from_arrays([pa.array(values[:, i]) for i in range(len(_MEASURED))], _MEASURED)


def text_measures(text: str | Column = "text") -> Column:
    """Measures of a whole text, as a struct.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in a 3-word window that occurs twice or more in the text)
    and ``n_lines`` (lines with a word).
    A null or empty text has zeros.
    """
    kind = "struct<" + ",".join(f"{name}:long" for name in _MEASURED) + ">"
    return F.arrow_udf(_measures, kind).asNondeterministic()(text)


def base_failed(m: Column) -> Column:
    """The fixed rules: too few words, or too many of them in repeated windows."""
    return (m.n_words < LEAST_WORDS) | (100 * m.n_repeat_words > MOST_REPEATS * m.n_words)


def _share(m: Column, name: str) -> Column:
    part, whole, more, longer = SHARES[name]
    return (m[part] + more) / (m[whole] + longer)


def thresholds(docs: DataFrame, text: str = "text", by: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """The range of acceptable shares of every group: ``group`` (a struct of ``by``), ``n`` (documents
    that pass the fixed rules), and for each share a struct of ``low`` and ``high``.

    Quartiles are read from quantile sketches. Sketches are built where the rows lie and
    merged by group, and wider groups merge their sketches, so no group's rows meet in
    one task. The fewer documents a group has, the more its quartiles lean on those of all
    documents that share the first grouping column, and these in turn on those of all.
    """
    measured = docs.select(F.struct(*by).alias("group"), text_measures(text).alias("m")).where(~base_failed(F.col("m")))
    groups = measured.groupBy("group").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(_share(F.col("m"), s)).alias(s) for s in SHARES])
    first = F.col("group").getField(by[0])
    groups = groups.withColumn("first", first).checkpoint()

    def quartiles(rows: DataFrame, name: str) -> Column:
        return F.struct("n", *[F.array(*[F.kll_sketch_get_quantile_double(s, F.lit(q)) for q in (0.25, 0.75)]).alias(s)
                               for s in SHARES]).alias(name)

    def leaning(own: str, wider: Column, share: str, place: int) -> Column:
        n = F.col(own)["n"]
        return (n * F.col(own)[share][place] + PRIOR * wider) / (n + PRIOR)

    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(s).alias(s) for s in SHARES]]
    wider = groups.groupBy("first").agg(*merged)
    whole = groups.agg(*merged).where("n > 0")
    whole = whole.select(quartiles(whole, "whole")).first()
    wider = wider.select(F.col("first").alias("wider_first"), quartiles(wider, "wider"))
    rows = groups.select("group", "first", quartiles(groups, "own")).join(wider, F.col("first").eqNullSafe(F.col("wider_first")))
    limits = []
    for share in SHARES:
        low, high = (leaning("own", leaning("wider", F.lit(whole.whole[share][i] if whole else None), share, i), share, i) for i in (0, 1))
        limits.append(F.struct((low - FENCE * (high - low)).alias("low"), (high + FENCE * (high - low)).alias("high")).alias(share))
    return rows.select("group", F.col("own.n").alias("n"), *limits)


def judge(docs: DataFrame, text: str = "text", by: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Append the text measures, ``base_failed`` and ``kept`` to every document.

    A document is kept when it passes the fixed rules, none of its shares of symbols,
    repeated words and repeated lines exceeds its group's threshold, and its words are
    neither too short nor too long for its group. A document without symbols or repeats
    never fails for them. Null group values form groups of their own; repeated rows
    get the same verdict; an empty table gives an empty table. Columns of the input
    that have the names of appended ones are replaced.
    """
    limits = broadcast_if_small(thresholds(docs, text, by).checkpoint(), BROADCAST_GROUPS)
    m = F.col("m")
    rows = boxed(docs, key=F.struct(*by), m=text_measures(text))
    rows = rows.join(limits, rows.key.eqNullSafe(limits.group), "left")
    within = _share(m, TWO_SIDED) >= F.col(TWO_SIDED)["low"]
    for share, (part, *_) in SHARES.items():
        within &= (m[part] == 0) | (_share(m, share) <= F.col(share)["high"])
    # Groups without thresholds have no document that passes the fixed rules.
    return unboxed(rows, **{name: m[name] for name in MEASURES},
                   base_failed=base_failed(m), kept=~base_failed(m) & F.coalesce(within, F.lit(False)))
