"""Result tables of the text jobs against plain Python, over documents with nulls and repeated rows."""

import collections
import hashlib
import os
import re
import zlib

import numpy as np
import pytest

from driftline.llm import jobs

SPACE = "[\\x20\\x09-\\x0D]"


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _held_out(doc_id, modulus, remainder):
    return zlib.crc32(str("" if doc_id is None else doc_id).encode()) % modulus == remainder


@pytest.fixture(scope="module")
def folder(data_root):
    if not os.path.isdir(f"{data_root}/odd"):
        pytest.skip("no odd-rows copy of the tables")
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def corpus(spark, folder):
    return jobs.documents(spark, folder).select("doc_id", "text", "lang", "source").collect()


def _same(result, columns, want):
    got = collections.Counter(tuple(r) for r in result.select(*columns).collect())
    want = collections.Counter(want)
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])


def test_exact_copies(spark, folder, corpus):
    groups = collections.defaultdict(list)
    for r in corpus:
        groups[re.sub(SPACE, "", r.text or "")].append((-len(r.text or ""), r.doc_id))
    rows = [(i, min(g)[1], len(g), i == min(g)[1], _sha(text)) for text, g in groups.items() for _, i in g]
    _same(jobs.exact_copies(spark, folder), ["doc_id", "keep_id", "group_size", "kept", "text_sha256"], rows)


def test_repeated_passages(spark, folder, corpus):
    texts = [(r.doc_id, _words(r.text)) for r in corpus]
    windows = collections.Counter(hash(tuple(w[k:k + 35])) for _, w in texts for k in range(len(w) - 34))
    rows = []
    for doc_id, words in texts:
        gone = bytearray(len(words))
        for k in range(len(words) - 34):
            if windows[hash(tuple(words[k:k + 35]))] > 1:
                gone[k:k + 35] = b"\1" * 35
        rows.append((doc_id, len(words), sum(gone), _sha(" ".join(w for w, g in zip(words, gone) if not g))))
    _same(jobs.repeated_passages(spark, folder), ["doc_id", "n_words", "n_removed", "kept_sha256"], rows)


def test_secret_spans(spark, folder, corpus):
    kinds = {"assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
             "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]+", 0, 24)}
    rows, base = [], {}
    for r in corpus:
        spans = sorted((m.start(), k, m.end(), kind) for k, (kind, (pattern, group, least)) in enumerate(kinds.items())
                       for m in re.finditer(pattern, r.text or "") if len(m[group]) >= least)
        listed = [f"{kind}:{start}:{end}" for start, _, end, kind in spans]
        base[r.doc_id] = listed
        rows.append((r.doc_id, *[sum(s[3] == kind for s in spans) for kind in kinds], _sha(",".join(listed))))
    result = jobs.secret_spans(spark, folder).persist()
    _same(result, ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256"], rows)
    for r in result.collect():
        spans = [s for s in r.spans.split(",") if s]
        assert set(base[r.doc_id]) <= set(spans) and r.n_live + r.n_copied == len(spans)
    assert any(base.values())


def test_quality_rules(spark, folder, corpus):
    rows = []
    for r in corpus:
        words = _words(r.text)
        windows = collections.Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
        again = {p for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for p in (k, k + 1, k + 2)}
        lines = [line for line in (r.text or "").split("\n") if _words(line)]
        rows.append((r.doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", r.text or "")), len(lines) - len(set(lines)),
                     len(again), len(words) < 50 or 100 * len(again) > 50 * len(words)))
    result = jobs.quality_rules(spark, folder).persist()
    _same(result, ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"], rows)
    assert result.where("kept and base_failed").count() == 0 < result.where("kept").count()


def test_similar_documents(spark, folder, corpus):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = []
    for r in corpus:
        words = _words((r.text or "").translate(lower))
        sets.append({tuple(words[k:k + 4]) for k in range(len(words) - 3)} or ({tuple(words)} if words else set()))
    group = list(range(len(sets)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ordered = sorted((i for i, s in enumerate(sets) if s), key=lambda i: len(sets[i]))
    for at, a in enumerate(ordered):
        for b in ordered[at + 1:]:
            if 100 * len(sets[a]) < 85 * len(sets[b]):
                break
            both = len(sets[a] & sets[b])
            if 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                group[root(a)] = root(b)
    least = {}
    for i, r in enumerate(corpus):
        least[root(i)] = min(least.get(root(i), r.doc_id), r.doc_id)
    rows = [(r.doc_id, len(sets[i]), least[root(i)]) for i, r in enumerate(corpus)]
    _same(jobs.similar_documents(spark, folder), ["doc_id", "n_shingles", "component_id"], rows)


def test_source_mix(spark, folder, corpus):
    size = collections.Counter()
    for r in corpus:
        size[r.source] += len(_words(r.text))
    weights = {s: k % 3 + 1 for k, s in enumerate(sorted(size, key=lambda s: (s is None, s or "")))}
    target, left, open_ = {}, sum(size.values()), dict(weights)
    while True:
        share = {s: left * w / sum(open_.values()) for s, w in open_.items()}
        full = [s for s in share if share[s] > 3 * size[s]]
        if not full:
            break
        for s in full:
            target[s] = 3.0 * size[s]
            left -= target[s]
            del open_[s]
    target |= share
    result = jobs.source_mix(spark, folder).collect()
    source = {r.doc_id: r.source for r in corpus}
    assert collections.Counter((r.doc_id, r.size) for r in result) == collections.Counter((r.doc_id, len(_words(r.text))) for r in corpus)
    taken, largest = collections.Counter(), collections.Counter()
    for r in result:
        name = source[r.doc_id]
        assert r.source_size == size[name] and r.target == pytest.approx(target[name]) and 0 <= r.taken <= 3 * r.size
        taken[name] += r.taken
        largest[name] = max(largest[name], r.size)
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in size)


def test_packed_sequences(spark, folder, corpus):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    rows = []
    for r in corpus:
        ids = np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2], "<u4")
        cuts = [0, *range(len(ids) % 1024 or 1024, len(ids), 1024), len(ids)]
        rows += [(r.doc_id, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    result = jobs.packed_sequences(spark, folder).persist()
    _same(result, ["doc_id", "piece", "start", "length", "ids_crc32"], rows)
    ends = collections.Counter()
    for r in sorted(result.collect(), key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 1024 and len(ends) <= 1.02 * sum(r[3] for r in rows) / 1024 + 1


def test_classified_documents(spark, folder, corpus):
    languages = jobs.document_languages(spark, folder).persist()
    _same(languages, ["doc_id", "held_out"], [(r.doc_id, _held_out(r.doc_id, 4, 2)) for r in corpus])
    known = {r.lang for r in corpus if r.lang is not None}
    unknown = {r.doc_id for r in corpus if not any(c.isalpha() for c in r.text or "")}
    true = {r.doc_id: r.lang for r in corpus}
    found = languages.collect()
    assert all((r.lang_pred == "und") if r.doc_id in unknown else (r.lang_pred in known) for r in found) and unknown
    assert all(0 <= r.score <= 1 for r in found)
    held = [r.lang_pred == true[r.doc_id] for r in found if r.held_out and true[r.doc_id] and r.doc_id not in unknown]
    assert np.mean(held) > 0.95
    quality = jobs.document_quality(spark, folder).persist()
    _same(quality, ["doc_id", "held_out"], [(r.doc_id, _held_out(r.doc_id, 5, 0)) for r in corpus])
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in quality.collect())
