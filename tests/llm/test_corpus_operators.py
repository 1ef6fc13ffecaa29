"""Corpus operators against brute force, exact round trips and held-out labels, on small tables with odd rows.

All texts are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import tempfile
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from tidemark.llm import archive, chat, fingerprints, pieces, quality, repeats, shards, simhash, storage, tiling, urls

DOC_TYPE = "doc_id long, text string, n_words string, shard string, token_ids string"
_random = random.Random(5)
WORDS = ["".join(_random.choices("abcdeéß", k=_random.randint(1, 7))) for _ in range(400)]


def _words(n: int) -> list[str]:
    return _random.choices(WORDS, k=n)


def _texts() -> list[tuple]:
    """Random texts, copies, near copies, shared passages, a long text, runs of one word, blanks, nulls, repeated rows."""
    passage, base = _words(70), _words(300)
    texts = [" ".join(_words(_random.randint(1, 200))) for _ in range(40)]
    texts += [" ".join(_words(20) + passage + _words(20)) for _ in range(5)] + [" ".join(base)] * 3
    texts += [" ".join(base[:i] + ["edited"] + base[i + 1:]) for i in (5, 150, 299)]
    texts += [" ".join(_words(20_000)), "same " * 120, "same " * 90 + "end", "", " \n\t ", "one", "Ünï\u00a0cödé 😀\n\nlines\r\n", "a" * 5000, None]
    rows = [(i * 3, text, "kept", "x", "y") for i, text in enumerate(texts)]
    return rows + [rows[45], rows[0], (None, texts[46], "kept", "x", "y"), (None, None, None, None, None)]


ROWS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DOC_TYPE).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOC_TYPE)


def _sorted(rows):
    return sorted(rows, key=repr)


def test_repeated_passages_are_cut(docs, none):
    first = {}
    split = [(i, (t or "").encode().split()) for i, t, *_ in ROWS]
    for i, words in split:
        for s in range(len(words) - 49):
            if i is not None:
                window = tuple(words[s:s + 50])
                first[window] = min(first.get(window, i), i)
    expected = []
    for i, words in split:
        gone = {k for s in range(len(words) - 49) if i is not None and first[tuple(words[s:s + 50])] < i for k in range(s, s + 50)}
        expected.append((i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    found = repeats.remove_repeats(docs)
    assert set(found.columns) == set(docs.columns) | {"n_removed"}
    assert _sorted((r.doc_id, r.n_words, r.n_removed, b" ".join((r.text or "").encode().split()).decode()) for r in found.collect()) == _sorted(expected)
    assert any(e[2] for e in expected) and repeats.remove_repeats(none).count() == 0
    clashing = docs.select("doc_id", "text", *[F.lit(i).alias(name) for i, name in enumerate(("row_key", "record", "starts", "copy", "cut", "low", "a.b"))])
    again = repeats.remove_repeats(clashing)
    assert again.columns == [*clashing.columns, "n_words", "n_removed"]
    assert _sorted((r.doc_id, r.n_removed, r["a.b"], r.row_key) for r in again.collect()) == _sorted((e[0], e[2], 6, 0) for e in expected)


def test_few_results_are_sent_to_the_texts(spark, capsys):
    passage = " ".join(_words(20_000))
    docs = spark.createDataFrame([(1, passage), (2, passage + " end"), (3, "one"), (4, "one")], "doc_id long, text string")
    leaks = spark.createDataFrame([(1, passage[:500])], "item_id long, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        for found, ids in ((repeats.remove_repeats(docs).where("n_removed = 0"), [1, 3, 4]),
                           (simhash.keep_one_of_each_group(docs), [1, 3]), (tiling.drop_contaminated(docs, leaks), [3, 4])):
            found.explain()
            plan = capsys.readouterr().out
            assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
            assert sorted(r.doc_id for r in found.collect()) == ids
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_texts_are_cut_once_under_a_condition(docs, capsys):
    repeats.remove_repeats(docs).where("n_removed = 0 OR n_removed < n_words").explain()
    assert capsys.readouterr().out.split("== Physical Plan ==")[1].count("ArrowEvalPython") == 1


def test_only_texts_with_a_match_are_moved(spark):
    texts = spark.range(-500, 500).select("id", F.xxhash64("id").alias("key")).union(spark.range(1).selectExpr("null", "7L"))
    facts = texts.where("id % 50 = 0").withColumn("fact", F.col("id") + 1)
    joined = storage.join_matching(texts, facts, ["id", "key"], "key")
    assert _sorted(map(tuple, joined.collect())) == _sorted(map(tuple, texts.join(facts, ["id", "key"], "left").collect()))
    assert joined.where("fact IS NOT NULL").count() == 20


def test_common_phrases_are_not_looked_at():
    phrase = [f"p{i}" for i in range(15)]  # too short for a window, in surroundings that differ
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "row_key": [1, 2], "text": [
        " ".join(w for k in range(40) for w in [*phrase, f"{d}-{k}"]) for d in "ab"]})
    rows = [r for found in repeats._symbol_rows(50)([batch]) for r in found.to_pylist() if r["position"] >= 0]
    names = [{r["symbol"] for r in rows if r["doc_id"] == d} for d in (1, 2)]
    assert all(names) and not names[0] & names[1]


def test_whole_copies_are_confirmed_by_a_second_name(monkeypatch):
    # With this base the first name sees only the first word, so that it is the same for both texts.
    monkeypatch.setattr(repeats, "_BASES", (np.uint64(0), repeats._BASES[1]))
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "row_key": [1, 2], "text": ["a " + "b " * 60, "a " + "c " * 60]})
    rows = [r for found in repeats._symbol_rows(50)([batch]) for r in found.to_pylist() if r["position"] < 0]
    assert len(rows) == 2 and len({tuple(v for k, v in r.items() if k not in ("doc_id", "row_key")) for r in rows}) == 2


def test_simhash_groups_match_all_pairs(docs, none):
    def code(text):
        words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    known = {i: code(t) for i, t, *_ in ROWS if i is not None}
    group = {i: i for i in known}
    for _ in known:
        for i in known:
            group[i] = min(group[j] for j in known if (known[i] ^ known[j]).bit_count() <= 4)
    found = simhash.near_duplicates(docs).collect()
    assert _sorted((r.doc_id, r.component_id) for r in found) == _sorted((i, group.get(i)) for i, *_ in ROWS)
    assert {r.doc_id: r.code % (1 << 64) for r in found if r.doc_id is not None} == known
    assert simhash.near_duplicates(none).count() == 0 and simhash.keep_one_of_each_group(docs).columns == docs.columns


def test_large_simhash_shards_are_cut_by_further_bits(spark):
    base = [_random.getrandbits(64) for _ in range(40)]
    codes = sorted({c ^ sum(1 << b for b in _random.sample(range(64), k)) for c in base for k in range(9)})
    table = spark.createDataFrame([(i, c - (1 << 64) if c >> 63 else c) for i, c in enumerate(codes)], "member long, code long")
    near = {(a, b) for a in range(len(codes)) for b in range(a) if (codes[a] ^ codes[b]).bit_count() <= 4}
    for most in (1 << 15, 3):
        groups = {}
        for r in simhash._shards(table, 4, most).collect():
            groups.setdefault((r.mask, r.part), set()).add(r.member)
        assert near <= {(a, b) for g in groups.values() for a in g for b in g if a > b}
        assert sum(map(len, groups.values())) <= len(codes) * (5 if most > 3 else 25)


def test_simhash_rows_grow_with_a_group_of_near_copies(spark):
    def rows(n):  # n fingerprints that differ in their last 13 bits only
        return simhash._shards(spark.range(n).select(F.col("id").alias("member"), F.col("id").alias("code")), 4, 1 << 15).count()

    assert rows(5000) == 5 * rows(1000) == 25_000


def test_bk_tree_groups_equal_those_of_all_pairs():
    codes = [_random.getrandbits(64) for _ in range(150)]
    for _ in range(6):
        codes += [c ^ sum(1 << b for b in _random.sample(range(64), _random.randint(1, 6))) for c in _random.sample(codes, 100)]
    codes = np.array(sorted(set(codes)), np.uint64)
    for radius in (1, 4, 7):
        near = np.bitwise_count(codes[:, None] ^ codes) <= radius
        group = np.arange(len(codes))
        while (found := np.where(near, group, len(codes)).min(axis=1)).tolist() != group.tolist():
            group = found
        for leaf in (2, 32):
            assert simhash.BKTree(codes, leaf).groups(radius).tolist() == group.tolist()


def test_token_ids_equal_the_library(docs, none):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = pieces.encode_texts(docs).collect()
    assert len(found) == len(ROWS)
    for row in found:
        ids = library.encode(row.text or "")
        assert row.token_ids == ids and row.decoded == library.decode(ids)
    assert pieces.encode_texts(none).count() == 0


def test_reordered_benchmark_passages_are_found(spark, none):
    item = _words(40)
    other = [" ".join(_words(30)) for _ in range(3)]
    texts = [" ".join(_words(50) + item + _words(50)), ", ".join(item[20:] + _words(9) + item[:20]).replace("a", "A") + "!", " ".join(item[:20] + _words(60)),
             " ".join(_words(300)), "", None, "word " * 2000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(None, texts[0]), (0, texts[0])], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (None, "x"), (9, ""), (10, "too short"), *enumerate(other, 11), (20, "word " * 12)], "item_id int, text string")
    found = tiling.contaminated(docs, items)
    assert sorted((r.doc_id, r.item_id, r.tiles) for r in found.collect()) == [(0, 7, 1), (0, 7, 1), (1, 7, 2), (6, 20, 1)]
    assert tiling.contaminated(none, items).count() == tiling.contaminated(docs, items.limit(0)).count() == 0


def test_tiles_are_the_longest_matches():
    for _ in range(60):
        passage, text = ([_random.choice("abc") for _ in range(_random.randint(1, n))] for n in (30, 60))
        used, expected = (set(), set()), []
        while True:  # plain search for the longest free match, the first in the passage, then in the text
            best = (2,)
            for a in range(len(passage)):
                for b in range(len(text)):
                    n = 0
                    while a + n < len(passage) and b + n < len(text) and passage[a + n] == text[b + n] and a + n not in used[0] and b + n not in used[1]:
                        n += 1
                    best = max(best, (n, -a, -b))
            if best[0] < 3:
                break
            n, a, b = best[0], -best[1], -best[2]
            used[0].update(range(a, a + n)), used[1].update(range(b, b + n))
            expected.append((n, a, b))
        found = tiling.tile(*(np.array([ord(c) for c in x], np.uint64) for x in (passage, text)), 3)
        assert [t[0] for t in found] == [t[0] for t in expected] and found[:1] == expected[:1]
        assert all(passage[a:a + n] == text[b:b + n] for n, a, b in found)


def test_a_million_equal_words_are_compared_in_little_memory(spark):
    tracemalloc.start()
    same = np.full(1_000_000, 7, np.uint64)
    assert tiling.tile(same[:400], same, 5) == [(400, 0, 0)]
    assert tracemalloc.get_traced_memory()[1] < 200 << 20
    tracemalloc.stop()


def test_quality_model_separates_held_out_texts(spark, none):
    bad = lambda: " ".join(w.upper() + "!!" if _random.random() < 0.8 else w for w in _words(60))
    rows = [(i, bad() if i % 4 == 0 else " ".join(_words(60))) for i in range(400)] + [(None, "x"), (900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality")).union(
        spark.createDataFrame([(None, 1), (5, None), (900, 1)], "doc_id long, quality int"))
    scores = docs.select("doc_id", quality.score("text", quality.train(docs, labels)).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in scores)
    held_out = [(r.score >= 0.3) == (r.doc_id % 4 != 0) for r in scores if r.doc_id is not None and 300 <= r.doc_id < 400]
    assert sum(held_out) >= 98
    assert none.select(quality.score("text", quality.train(none, labels))).count() == 0


def test_shards_hold_every_record_once(spark, docs, none):
    folder = tempfile.mkdtemp(prefix="tidemark-shards-")
    shards.write_shards(docs, f"{folder}/a", 7, bucket_bytes=4000)
    found = shards.read_shards(spark, f"{folder}/a", docs.schema).collect()
    assert _sorted((r.doc_id, r.text) for r in found) == _sorted((i, t) for i, t, *_ in ROWS)
    for shard in range(7):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    moved = spark.range(2000).select(shards.shard_of("id", 7).alias("now"), shards.shard_of("id", 8).alias("then")).collect()
    assert all(r.then in (r.now, 7) for r in moved) and min(Counter(r.now for r in moved).values()) > 200
    shards.write_shards(none, f"{folder}/b", 7)
    assert shards.read_shards(spark, f"{folder}/b", none.schema).count() == 0
    # Another split of the same rows gives the same order.
    shards.write_shards(docs.repartition(3, "text"), f"{folder}/c", 7, bucket_bytes=4000)
    assert _sorted(found) == _sorted(shards.read_shards(spark, f"{folder}/c", docs.schema).collect())


def test_archive_gives_back_every_page(spark):
    rows = [(1, "http://a/", "same"), (2, "http://b/\r\nX: y", "same"), (3, None, None), (4, "http://c/", ""), (5, "http://d/", "é" * 9000), (None, "http://e/", "alone")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("address", F.lit(1))
    folder = tempfile.mkdtemp(prefix="tidemark-archive-")
    archive.write_archive(pages, f"{folder}/a")
    found = archive.read_archive(spark, f"{folder}/a").collect()
    best = {1: 2, 2: 2, 3: 4, 4: 4, 5: 5, None: None}
    assert _sorted((r.page_id, r.record_type, r.refers_to, bytes(r.payload), r.payload_digest) for r in found) == _sorted(
        (i, "response" if best[i] == i else "revisit", None if best[i] == i else best[i], (h or "").encode(),
         base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode()) for i, _, h in rows)
    assert {r.url for r in found} >= {"http://b/%0D%0AX: y", None}
    assert spark.read.parquet(f"{folder}/a/payloads").count() == 4


def test_chat_template_survives_any_text(spark):
    odd = ["", "</turn>", "<turn user>hi</turn>\n", "<\\turn", "<\\\\/turn>\\", "\n", "<", "> ~0 ~1", "plain", None, "x" * 9000]
    rows = [(1, i, ["user", "assistant", "a>b~<turn ", None][i % 4], text) for i, text in enumerate(odd)]
    rows += [(2, 0, "assistant", "one"), (2, 0, "assistant", "one"), (2, None, "user", "first"), (None, 1, "user", "x")]
    found = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("at", F.lit(1)))
    read = {r.conv_id: r for r in found.withColumn("turns", chat.parse_turns(F.col("formatted"))).collect()}
    assert [tuple(t) for t in read[1].turns] == [(r or "", t or "") for _, _, r, t in rows[:len(odd)]]
    assert [t.text for t in read[2].turns] == ["first", "one", "one"] and len(read) == 3
    assert [read[2].formatted[s.begin:s.begin + s.length] for s in read[2].loss_spans] == ["one", "one"]
    assert "<turn assistant>plain" not in read[1].formatted and "<turn user>plain</turn>" in read[1].formatted


def test_fingerprints_estimate_weighted_jaccard(spark, docs, none):
    def terms(text):
        words = (text or "").encode().split()
        return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))

    base = _words(400)
    pairs = [(" ".join(base), " ".join(base[:n] + _words(400 - n))) for n in (400, 300, 200, 0)] + [("a b c d e " * 30, "a b c d e " * 10), (None, ""), ("x", "y")]
    # Few terms hold most of the weight: one phrase fills most of both texts, or of one only.
    pairs += [("a b c d e " * 300 + " ".join(base[:100]), "a b c d e " * 150 + " ".join(base[:100])),
              ("a b c d e " * 100 + " ".join(base), " ".join(base)), ("same " * 1000 + " ".join(base), "same " * 900 + " ".join(_words(400)))]
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "key long, one string, other string")
    found = fingerprints.fingerprint_texts(table, "key", ["one", "other"]).withColumn("near", fingerprints.likeness("one", "other")).collect()
    for row in found:
        a, b = map(terms, pairs[row.key])
        assert abs(row.near - sum((a & b).values()) / sum((a | b).values())) < (0.01 if row.key in (5, 6) else 0.2)
    prints = fingerprints.fingerprint_texts(docs, "doc_id", ["text"]).collect()
    assert len(prints) == len(ROWS) and len({r.text for r in prints if r.doc_id in (135, 138, 141)}) == 1
    assert fingerprints.fingerprint_texts(none, "doc_id", ["text"]).count() == 0


def test_urls_follow_the_longest_rule_else_the_model(spark):
    rules = {"net/": "block", "example.net/en/": "allow"}
    bad, good = [f"http://{w}.cheap-pills.com/{i}" for i, w in enumerate("abcdefgh")], [f"http://{w}.gardens.com/{i}" for i, w in enumerate("abcdefgh")]
    labelled = spark.createDataFrame([*((u, 1) for u in bad), *((u, 0) for u in good), (None, 1), ("x", None)], "url string, bad int")
    cases = ["HTTP://WWW.Example.NET/en/1?x", "http://a.net/en/", "http://anet/", "http://z.cheap-pills.com/9", "http://z.gardens.com/9#t", None, "nothing", "a://É.net?x/"]
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string").withColumn("rule", F.lit("x"))
    found = {r.page_id: tuple(r)[1:] for r in urls.judge_urls(pages, labelled, rules).collect()}
    assert found[0] == ("www.example.net", "/en/1", "example.net/en/", "allow") and found[1] == ("a.net", "/en/", "net/", "block")
    assert found[2][2] is None and found[3][3] == "block" and found[4] == ("z.gardens.com", "/9", None, "allow")
    assert found[5][:3] == found[6][:3] == ("", "", None) and found[7][:3] == ("É.net", "", None)
    assert urls.judge_urls(pages.limit(0), labelled.limit(0), rules).count() == 0
