"""Packing of tokenised documents into training sequences by the sum-of-squares rule.

Documents become token pieces of at most one sequence. Each piece goes where it leaves
the smallest sum of squared counts of open sequences per remaining gap. That keeps gaps
of every size in stock, so later pieces find one that fits exactly.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType

#: Tokens of a sequence.
SEQUENCE = 1024
#: Id appended to every document.
END_ID = 2
#: Pieces packed together, on average. Each such shard leaves a few sequences part full.
SHARD = 50_000
_NEVER = np.iinfo(np.int64).max
#: Shards are numbered in the high bits of a sequence's id.
_SHARD_ID = 1 << 32

#: How the vocabulary splits text before merging bytes, and its one special token.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPECIAL = {"<|endoftext|>": 50256}


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("byte_bpe", pat_str=_SPLIT, special_tokens=_SPECIAL,
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def tokenize(docs: DataFrame, tokenizer_dir: str, doc_id: str = "doc_id", text: str = "text",
             most: int = SEQUENCE) -> DataFrame:
    """The token pieces of every document: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``.

    A document is its byte-level BPE ids (vocabulary ``byte_bpe_50k`` of ``tokenizer_dir``)
    and END_ID; a null or empty text is END_ID alone. Only documents of over ``most``
    tokens are cut, into full pieces but for the first, which takes the rest. ``ids`` are
    little-endian unsigned 32-bit numbers. Rows that share a ``doc_id`` give rows each.
    """
    ranks = Path(tokenizer_dir, "byte_bpe_50k.tiktoken").read_bytes()
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(ranks).encode_to_numpy
        for batch in batches:
            # A few documents at a time: ids take more memory than text.
            for part in (batch.slice(at, 256) for at in range(0, batch.num_rows, 256)):
                rows = []
                for i, value in enumerate(part.column(1).to_pylist()):
                    ids = np.append(encode(value or "", allowed_special="all"), END_ID).astype("<u4")
                    cuts = [0, *range(len(ids) % most or most, len(ids), most), len(ids)]
                    rows += [(i, k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                place, *columns = zip(*rows)
                kinds = (pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(place)), *map(pa.array, columns, kinds)],
                    ["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(pieces, f"doc_id {kind}, piece int, start long, length long, ids binary")


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of every item, placed in the given order.

    An item goes to the gap that makes the sum over gaps of the squared number of open
    bins with that gap smallest; among equals the tightest gap wins. A new bin is opened
    only for an item that fits nowhere.
    """
    gaps = np.zeros(capacity + 1, np.int64)
    bins: list[list[int]] = [[] for _ in gaps]
    places, offsets, opened = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i, length in enumerate(lengths.tolist()):
        fits = gaps[length:] > 0
        if fits.any():
            # A bin leaves its gap and, unless the item fills it, joins a smaller one.
            change = np.where(fits, 2 * (gaps[:capacity - length + 1] - gaps[length:]) + 2, _NEVER)
            change[0] = 1 - 2 * gaps[length] if fits[0] else _NEVER
            gap = int(change.argmin()) + length
            place = bins[gap].pop()
            gaps[gap] -= 1
        else:
            gap, place, opened = capacity, opened, opened + 1
        places[i], offsets[i] = place, capacity - gap
        if gap > length:
            bins[gap - length].append(place)
            gaps[gap - length] += 1
    return places, offsets


def pack(pieces: DataFrame, capacity: int = SEQUENCE) -> DataFrame:
    """Append ``sequence_id`` and ``offset`` to token pieces with a ``length`` of 1 to ``capacity``.

    Pieces are dealt at random to shards of about SHARD pieces, each packed by one task,
    longest first. Offsets in a sequence follow each other without gaps from 0.
    """
    pieces = pieces.drop("sequence_id", "offset").checkpoint()
    shards = -(-pieces.count() // SHARD) or 1
    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def packed(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending")])
        places, offsets = sum_of_squares(table.column("length").to_numpy(), capacity)
        shard = table.column("sequence_id").to_numpy()
        return (table.set_column(table.column_names.index("sequence_id"), "sequence_id", pa.array(shard * _SHARD_ID + places))
                .append_column("offset", pa.array(offsets)))

    shard = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards))
    return pieces.withColumn("sequence_id", shard).groupBy("sequence_id").applyInArrow(packed, schema)
