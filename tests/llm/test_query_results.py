"""Results of the corpus queries over whole tables, digests included, against plain Python."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
import sentencepiece
import xxhash

import corpus_pipeline
from tidemark.llm import archive, pieces, repeats, shards, simhash

SPACE = re.compile(r"[\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def texts(tables):
    """Id and text of every document; nulls and repeated rows stay."""
    table = pq.read_table(f"{tables}/documents.parquet", columns=["doc_id", "text"])
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def _same(found, expected):
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _words(text: str | None) -> list[str]:
    return [w for w in SPACE.split(text or "") if w]


def test_shards(spark, tables, texts):
    found = shards.shuffled_shards(spark, tables)
    _same(found.select("doc_id", "size", "text_crc32"), [(i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in texts])
    slots, homes = defaultdict(list), defaultdict(set)
    for r in found.collect():
        slots[r.shard].append(r.slot)
        homes[r.doc_id].add((r.shard, r.grown_shard))
    assert set(slots) <= set(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 and next(iter(h))[1] in (next(iter(h))[0], 40) for h in homes.values())


def test_repeated_passages(spark, tables, texts):
    first, split = {}, [(i, _words(t)) for i, t in texts]
    for i, words in split:
        for s in range(len(words) - 49) if i is not None else ():
            window = hash(tuple(words[s:s + 50]))
            first[window] = min(first.get(window, i), i)
    expected = []
    for i, words in split:
        gone = set()
        for s in range(len(words) - 49) if i is not None else ():
            if first[hash(tuple(words[s:s + 50]))] < i:
                gone.update(range(s, s + 50))
        expected.append((i, len(words), len(gone), _digest(" ".join(w for k, w in enumerate(words) if k not in gone))))
    _same(repeats.repeated_passages(spark, tables), expected)


def test_archived_pages(spark, tables):
    table = pq.read_table(f"{tables}/pages.parquet", columns=["page_id", "html"])
    pages = [(i, (h or "").encode()) for i, h in zip(table["page_id"].to_pylist(), table["html"].to_pylist())]
    last = {}
    for i, payload in pages:
        last[payload] = max(last.get(payload, -1), -1 if i is None else i)
    found = archive.archived_pages(spark, tables).collect()
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest) for r in found), key=repr) == sorted(
        ((i, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode()) for i, p in pages), key=repr)
    responses = {base64.b32encode(hashlib.sha1(p).digest()).decode(): i for p, i in last.items()}
    for r in found:
        if r.record_type == "revisit":
            assert r.refers_to == responses[r.payload_digest]
        else:
            assert r.refers_to is None and (r.page_id is None or r.page_id == responses[r.payload_digest])
    assert len({r.payload_digest for r in found if r.record_type == "response"}) == len(responses)


def test_piece_ids(spark, tables, texts, library):
    ids = [(i, library.encode(t or "")) for i, t in texts]
    _same(pieces.piece_ids(spark, tables), [(i, len(n), _digest(",".join(map(str, n))), _digest(library.decode(n))) for i, n in ids])


def test_simhash_groups(spark, tables, texts):
    codes = {}
    for i, text in texts:
        words = _words(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[s:s + 4]).encode(), 42) for s in range(max(1, len(words) - 3))] if words else []
        codes.setdefault(i, set()).add(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = {i: i for i in codes if i is not None}
    near = [(a, b) for a in group for b in group if a < b and any((x ^ y).bit_count() <= 4 for x in codes[a] for y in codes[b])]
    changed = True
    while changed:
        changed = False
        for a, b in near:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    found = simhash.simhash_components(spark, tables).collect()
    assert len(found) == len(texts)
    assert all(int(r.fingerprint, 16) in codes[r.doc_id] and len(r.fingerprint) == 16 and r.component_id == group.get(r.doc_id) for r in found)


def test_pipeline_keeps_one_clean_copy(spark, tables, texts, library):
    kept = [r for r in corpus_pipeline.run(spark, tables).collect() if r.doc_id is not None]
    assert 0 < len(kept) < len(texts) and {r.doc_id for r in kept} <= {i for i, _ in texts}
    assert all(r.text == library.decode(r.token_ids) for r in kept)
    owners = defaultdict(set)
    for r in kept:
        words = _words(r.text)
        for s in range(len(words) - 49):
            owners[tuple(words[s:s + 50])].add(r.doc_id)
    assert all(len(o) == 1 for o in owners.values())
    joined = "\n".join(f" {' '.join(_words(r.text))} " for r in kept)
    passages = [" ".join(_words(t)) for t in pq.read_table(f"{tables}/benchmark.parquet")["text"].to_pylist()]
    assert not [p for p in passages if len(p.split()) >= 13 and f" {p} " in joined]
