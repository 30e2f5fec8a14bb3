"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent character n-grams of a language by rank. A document's
own most frequent n-grams are compared with each profile: every n-gram adds how far it
is out of place, and the language with the smallest sum wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from driftline.llm.frames import broadcast_if_small

#: N-grams of a profile, and the rank distance of one that a profile lacks.
PROFILE = 300
#: Profiles are learned from about this many labelled documents of each language at most.
FIT_DOCUMENTS = 5_000
#: Label tables are broadcast up to this many languages.
BROADCAST_LANGUAGES = 10_000
#: The answer for texts without letters.
UNKNOWN = "und"

_SPACE, _SHIFT = 32, np.int64(21)


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """Each code point's lower-case letter, or a space for what is no letter."""
    table = np.full(0x110000, _SPACE, np.int64)
    for code in range(0x110000):
        if (letter := chr(code)).isalpha():
            lower = letter.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 1- to 3-grams of a text's words and their counts, in ascending order of n-gram.

    Words are lower-cased and padded with a space on both sides. An n-gram is a number
    with 21 bits for each character.
    """
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.concatenate([[_SPACE], _folded()[codes], [_SPACE]])
    codes = codes[np.concatenate([[True], (codes[1:] != _SPACE) | (codes[:-1] != _SPACE)])]
    letters = codes != _SPACE
    pairs = (codes[:-1] << _SHIFT) | codes[1:]
    triples = (pairs[:-1] << _SHIFT) | codes[2:]
    return np.unique(np.concatenate([codes[letters], pairs[letters[:-1] | letters[1:]], triples[letters[1:-1]]]),
                     return_counts=True)


def ranked(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The PROFILE most frequent n-grams, most frequent first; ties in order of n-gram."""
    return grams[np.argsort(-counts, kind="stable")[:PROFILE]]


def learn_profiles(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """The ranked n-grams of each language of the labelled documents; null labels and texts don't count.

    Languages with more than FIT_DOCUMENTS documents are sampled by a hash of ``doc_id``.
    The driver receives PROFILE rows per language.
    """
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    rows = rows.select(F.col(doc_id).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    sizes = rows.groupBy(F.col("lang").alias("of")).count().checkpoint()
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)
    rows = rows.join(broadcast_if_small(sizes, BROADCAST_LANGUAGES), F.col("lang") == F.col("of"))
    rows = rows.where(draw * F.col("count") < FIT_DOCUMENTS).select("lang", "text")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, list] = {}
            for language, value in zip(*[c.to_pylist() for c in batch.columns]):
                found.setdefault(language, []).append(ngrams(value))
            for language, documents in found.items():
                grams, places = np.unique(np.concatenate([g for g, _ in documents]), return_inverse=True)
                counts = np.bincount(places, np.concatenate([n for _, n in documents]))
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(grams), pa.string()), pa.array(grams),
                                                  pa.array(counts.astype(np.int64))], ["lang", "gram", "n"])

    totals = rows.mapInArrow(counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list] = {}
    for row in totals.withColumn("rank", rank).where(F.col("rank") <= PROFILE).collect():
        profiles.setdefault(row["lang"], []).append((row["rank"], row["gram"]))
    return {language: np.array([gram for _, gram in sorted(rows)], np.int64) for language, rows in sorted(profiles.items())}


def predict_language(profiles: dict[str, np.ndarray], text: str | Column = "text") -> Column:
    """The language of a whole text, as a struct of ``lang`` and ``score``.

    The score is the winner's share of the closeness to all profiles, 0 to 1. Ties go to
    the first language in alphabetical order. Null texts, texts without a letter and an
    empty set of profiles give UNKNOWN with score 0.
    """
    languages = list(profiles)
    known = np.unique(np.concatenate([*profiles.values(), np.zeros(0, np.int64)]))
    ranks = np.full((len(known) + 1, len(languages)), -1, np.int64)
    for i, profile in enumerate(profiles.values()):
        ranks[np.searchsorted(known, profile), i] = np.arange(len(profile))

    def closest(value: str | None) -> tuple[str, float]:
        own = ranked(*ngrams(value))
        if not len(own) or not languages:
            return UNKNOWN, 0.0
        places = np.searchsorted(known, own)
        places[known[np.minimum(places, len(known) - 1)] != own] = len(known)
        theirs = ranks[places]
        distance = np.where(theirs < 0, PROFILE, np.abs(theirs - np.arange(len(own))[:, None])).sum(axis=0)
        closeness = 1 - distance / (PROFILE * len(own))
        best = int(distance.argmin())
        return languages[best], float(closeness[best] / closeness.sum()) if closeness[best] > 0 else 0.0

    def predicted(texts: pa.Array) -> pa.Array:
        answers = [closest(value) for value in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([a[0] for a in answers], pa.string()),
                                           pa.array([a[1] for a in answers], pa.float64())], ["lang", "score"])

    return F.arrow_udf(predicted, "struct<lang:string,score:double>").asNondeterministic()(text)
