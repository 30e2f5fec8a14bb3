"""Pieces of texts against the sentencepiece library."""

import hashlib
import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from driftline.llm import jobs, pieces


@pytest.fixture(scope="module")
def model():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def test_ids_and_texts_are_those_of_the_library(spark, model):
    rng = random.Random(5)
    # Made-up texts of characters that pieces treat differently.
    texts = ["".join(rng.choices("ab .,_²  \n\t▁éß梦想ｶﾞ\x00😀é<s></s>0x0A1", k=rng.randint(0, 80))) for _ in range(2000)]
    texts += [None, "", " ", " " * 999, "a" * 30_000, "梦" * 999, "<s>", "<0x0A>", " ⁇ x", "﻿x", "a b " * 20_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(4)
    found = rows.select("id", pieces.encoded(model).alias("ids")).select("id", "ids", pieces.decoded(model).alias("text"))
    library = SentencePieceProcessor(model_proto=model)
    ids = [library.encode(t or "", add_eos=True) for t in texts]
    assert {r.id: r.ids for r in found.collect()} == dict(enumerate(ids))
    assert {r.id: r.text for r in found.collect()} == dict(enumerate(library.decode(ids)))


def test_stray_bytes_and_control_ids_decode_as_in_the_library(model):
    library = SentencePieceProcessor(model_proto=model)
    for ids in ([], [1, 2], [3 + 0xE6, 3 + 0xA2, 300], [3 + 0xFF, 3 + 0x41, 2], [0, 400], [400, 0]):
        assert pieces.PieceVocabulary(model).decode(ids) == library.decode(ids)


def test_empty_table_has_no_rows(spark, model):
    assert spark.createDataFrame([], "text string").select(pieces.encoded(model)).collect() == []


def test_encoded_documents_of_the_odd_tables(spark, odd, model):
    library = SentencePieceProcessor(model_proto=model)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = []
    for row in jobs.documents(spark, odd).select("doc_id", "text").collect():
        ids = library.encode(row.text or "", add_eos=True)
        want.append((row.doc_id, len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids))))
    got = [tuple(r) for r in jobs.encoded_documents(spark, odd).collect()]
    assert sorted(got) == sorted(want) and len(want) > 900
