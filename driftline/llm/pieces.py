"""Encoding texts as pieces of a SentencePiece BPE vocabulary, and decoding them.

A prefix of a text always ends in the same piece, whatever follows it. So one pass fills
a table with the last piece of every prefix: an automaton finds the pieces that end at a
place, and the one that may follow the last piece of what is left before it is the entry.
Reading the table backwards from the end of the text gives its pieces. The time grows with
the length of the text, without a queue of merges.
"""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F
from sentencepiece import SentencePieceProcessor

#: The character that stands for a space in pieces.
SPACE = "▁"
#: Ways to cut text into words, from fine to none: letters and digits apart from other
#: characters, at spaces, or not at all. The first that cuts no piece is used, as no piece
#: then crosses a cut and words can be encoded one by one.
CUTS = (f"{SPACE}*(?:[^\\W_²]+|(?:[^\\w{SPACE}]|[_²])+)|{SPACE}+", f"{SPACE}*[^{SPACE}]+|{SPACE}+", "(?s:.+)")
#: Words of up to this many characters are remembered with their ids.
SHORT = 40
#: How many words, and how many pairs of pieces, a Python process remembers.
WORDS, PAIRS = 1 << 19, 1 << 20

NEVER = float("inf")

codecs.register_error("driftline-bytewise", lambda error: ("�", error.start + 1))


class _Words(dict):
    """What ``encode`` gives for a word; the last WORDS or so short words are remembered."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self._encode = encode
        self._older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self._older.get(word) or self._encode(word)
        if len(word) <= SHORT:
            if len(self) >= WORDS // 2:
                self._older = dict(self)
                self.clear()
            self[word] = ids
        return ids


class PieceVocabulary:
    """The pieces of a BPE model file's content, without user-defined or unused pieces."""

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)
        numbers = range(self._model.get_piece_size())
        special = [self._model.is_control(i) or self._model.is_unknown(i) or self._model.is_byte(i) for i in numbers]
        names = [self._model.id_to_piece(i) for i in numbers]
        self._costs = {names[i]: -self._model.get_score(i) for i in numbers if not special[i]}
        self._bytes = {int(names[i][1:-1], 16): i for i in numbers if self._model.is_byte(i)}
        self._end, self._unknown = self._model.eos_id(), self._model.unk_id()
        # Characters that are no piece have numbers after those of pieces.
        self._names = [*names, *sorted(set("".join(self._costs)) - self._costs.keys())]
        self._characters = {name: i for i, name in enumerate(self._names) if len(name) == 1}
        self._finder = ahocorasick.Automaton()
        for i, name in enumerate(names):
            if not special[i] and len(name) > 1:
                self._finder.add_word(name, (i, len(name)))
        self._finder.make_automaton()
        self._words = next(found for found in (re.compile(cut).findall for cut in CUTS)
                           if all(found(piece) == [piece] for piece in self._costs))
        self._pairs: dict[int, bool] = {}
        self._known = _Words(self._encode_word)
        self._texts = [b"" if special[i] else names[i].replace(SPACE, " ").encode() for i in numbers]
        for value, i in self._bytes.items():
            self._texts[i] = bytes([value])
        self._texts[self._unknown] = " ⁇ ".encode()
        # The space that encoding puts before a text comes back as the start of its first piece.
        added = self._model.normalize("a").startswith(SPACE)
        self._opening = {i for i in numbers if added and not special[i] and names[i].startswith(SPACE)}

    def _merged(self, text: str) -> list[str]:
        """A short text's pieces, by merging the best neighbours until none make a piece."""
        parts, cost = list(text), self._costs.get
        joined = [cost(a + b, NEVER) for a, b in pairwise(parts)]
        while joined and (best := min(joined)) < NEVER:
            i = joined.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del joined[i]
            for k in range(max(i - 1, 0), min(i + 1, len(joined))):
                joined[k] = cost(parts[k] + parts[k + 1], NEVER)
        return parts

    def _may_follow(self, pair: int, before: int, piece: int) -> bool:
        """Whether the two pieces' joint text has just these pieces; a negative ``before`` is none."""
        parts = [self._names[i] for i in (before, piece) if i >= 0]
        if len(self._pairs) >= PAIRS:
            self._pairs.clear()
        found = self._pairs[pair] = self._merged("".join(parts)) == parts
        return found

    def _encode_word(self, word: str) -> bytes:
        """The word's ids, as 32-bit numbers."""
        pairs, base = self._pairs, len(self._names)
        # The last piece of every prefix: its last character unless a longer piece fits.
        last = [-1, *[self._characters.get(c, -1) for c in word]]
        done = -1
        for at, (piece, length) in self._finder.iter(word):
            if at != done:
                before = last[at + 1 - length]
                pair = before * base + piece
                fits = pairs.get(pair)
                if self._may_follow(pair, before, piece) if fits is None else fits:
                    last[at + 1], done = piece, at
        ids, at = [], len(word)
        while at:
            piece = last[at]
            if 0 <= piece < len(self._texts):
                ids.append(piece)
                at -= len(self._names[piece])
            else:
                at -= 1
                ids += self._spelled(word[at])
        return array("i", reversed(ids)).tobytes()

    def _spelled(self, character: str) -> list[int]:
        """The byte pieces of a character that is no piece, last byte first."""
        if not self._bytes:
            return [self._unknown]
        return [self._bytes[value] for value in reversed(character.encode())]

    def encode(self, text: str) -> bytes:
        """The ids of a text and the end id, as 32-bit numbers."""
        words = self._words(self._model.normalize(text))
        return b"".join(map(self._known.__getitem__, words)) + self._end.to_bytes(4, "little")

    def decode(self, ids: list[int]) -> str:
        """The text of ids. Control ids give nothing, and each stray byte U+FFFD."""
        text = b"".join(map(self._texts.__getitem__, ids)).decode("utf-8", "driftline-bytewise")
        first = next((i for i in ids if self._texts[i]), None)
        return text[1:] if first in self._opening else text


@lru_cache(2)
def vocabulary(model: bytes) -> PieceVocabulary:
    """The vocabulary of a model, made once in each Python process."""
    return PieceVocabulary(model)


def _listed(ids: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *map(len, ids)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))


def encoded(model: bytes, text: str | Column = "text") -> Column:
    """The ids of a whole text, the end id last; a null or empty text has the end id alone.

    ``model`` is the content of a SentencePiece BPE model file. The ids are those that the
    sentencepiece library gives without sampling.
    """

    def encode(texts: pa.Array) -> pa.Array:
        return _listed([vocabulary(model).encode(value or "") for value in texts.to_pylist()])

    return F.arrow_udf(encode, "array<int>").asNondeterministic()(text)


def decoded(model: bytes, ids: str | Column = "ids") -> Column:
    """The text of a list of ids; null for null."""

    def decode(lists: pa.Array) -> pa.Array:
        ids, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().fill_null(0)).tolist()
        texts = [vocabulary(model).decode(ids[a:b].tolist()) for a, b in zip([0, *ends], ends)]
        return pa.array(texts, pa.string(), mask=lists.is_null().to_numpy(zero_copy_only=False))

    return F.arrow_udf(decode, "string").asNondeterministic()(ids)


def round_trip(model: bytes, text: str | Column = "text") -> Column:
    """A struct of ``ids`` as by ``encoded`` and ``text``, what they decode to, made in one pass."""

    def both(texts: pa.Array) -> pa.Array:
        words = vocabulary(model)
        ids = [words.encode(value or "") for value in texts.to_pylist()]
        back = [words.decode(np.frombuffer(part, "<i4").tolist()) for part in ids]
        return pa.StructArray.from_arrays([_listed(ids), pa.array(back, pa.string())], ["ids", "text"])

    return F.arrow_udf(both, "struct<ids:array<int>,text:string>").asNondeterministic()(text)
