"""Each operator against a brute-force version or an exact round trip, on small rows
that include nulls, empty texts, repeated rows, ties and clashing column names."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wordhoard.llm import components, convnet, labelled, packing, rules, sharding, simhash, substring, subwords, urls, vectors, warc
from wordhoard.llm.words import window_hashes, word_bounds, word_hashes

DOCS = "doc_id bigint, text string"


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    r = random.Random(3)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "ru") for b in ("", "s", "t.", "É", "x,")]
    passage = " ".join(r.choices(words, k=40))
    rows = [(i, " ".join(r.choices(words, k=r.randint(0, 60)))) for i in range(60)]
    rows += [(100 + i, f"{' '.join(r.choices(words, k=5))}\n{passage}  {' '.join(r.choices(words, k=i))}") for i in range(8)]
    rows += [(200, rows[5][1]), (5, rows[5][1]), (5, "other text"), (201, rows[5][1]), (None, passage), (300, None), (301, ""), (302, " \n\t")]
    return [*rows, (400, passage.replace(" ", "\t")), (401, "one two"), (402, "One TWO")]


def reach(nodes, linked) -> dict:
    """The smallest node that each one reaches."""
    least = {n: n for n in nodes}
    while True:
        new = {a: min([least[b] for b in nodes if linked(a, b)] + [least[a]]) for a in nodes}
        if new == least:
            return least
        least = new


def test_components_of_paths_rings_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(60, 50), (50, 70), (70, 60), (5, 5), (90, None)] + [(100, 100 + i) for i in range(1, 30)]
    found = dict(components.connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect())
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys((50, 60, 70), 50), **dict.fromkeys(range(100, 130), 100)}
    assert components.connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def slow_fingerprint(text: str | None) -> int:
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = lower.encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_their_groups(spark, texts):
    df = spark.createDataFrame(texts, DOCS).withColumn("fingerprint", F.lit("clash"))
    prints = [(i, slow_fingerprint(t)) for i, t in texts]
    least = reach({p for _, p in prints}, lambda a, b: (a ^ b).bit_count() <= 2)
    first = {}
    for i, p in prints:
        if i is not None:
            first[least[p]] = min(first.get(least[p], i), i)
    expected = sorted((str(i), f"{p:016x}", first.get(least[p])) for i, p in prints)
    found = simhash.near_duplicates(df).collect()
    assert sorted((str(r[0]), r[1], r[2]) for r in found) == expected
    kept = simhash.one_of_each_group(df).collect()
    assert len(kept) == len(set(least.values()))
    assert kept[0].asDict().keys() == {"doc_id", "text", "fingerprint"}


@pytest.mark.parametrize("dense", [2, 512])
def test_links_within_two_bits(spark, dense):
    r = random.Random(1)
    values = {r.getrandbits(64) for _ in range(60)}
    for v in list(values)[:20]:
        values |= {v ^ (1 << r.randrange(64)) ^ (1 << r.randrange(64)) for _ in range(4)}
    signed = {v - (1 << 64) if v >> 63 else v: v for v in values}
    df = spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")
    links = simhash.near_links(df, 2, dense=dense)
    found = dict(components.connected_components(links).collect())
    least = reach(list(signed), lambda a, b: (signed[a] ^ signed[b]).bit_count() <= 2)
    assert {v: found.get(v, v) for v in signed} == least


def test_thresholds_prefer_the_cheap_part():
    costs = [[0, 5, 50, 500], [0, 1, 2, 900]]
    assert simhash.allocate_thresholds(costs, 2) == [0, 1]
    assert sum(simhash.allocate_thresholds([[0, 1, 1, 1]] * 5, 2)) == -2


def test_repeated_passages(spark, texts):
    docs = [(i, (t or "").encode().split()) for i, t in texts]
    first: dict = {}
    for i, w in docs:
        for j in range(len(w) - 12):
            if i is not None:
                first[tuple(w[j : j + 13])] = min(i, first.get(tuple(w[j : j + 13]), i))
    expected = []
    for i, w in docs:
        gone = {j + k for j in range(len(w) - 12) for k in range(13) if i is not None and first[tuple(w[j : j + 13])] < i}
        kept = b" ".join(x for j, x in enumerate(w) if j not in gone)
        expected.append((str(i), len(w), len(gone), hashlib.sha256(kept).hexdigest()))
    assert any(e[2] for e in expected)
    df = spark.createDataFrame(texts, DOCS).withColumn("spans", F.lit(1))
    found = substring.remove_repeats(df, digest=True).collect()
    assert sorted((str(r[0]), *r[1:]) for r in found) == sorted(expected)
    cut = substring.remove_repeats(df)
    assert cut.columns == df.columns
    digests = sorted(hashlib.sha256(b" ".join((r["text"] or "").encode().split())).hexdigest() for r in cut.collect())
    assert digests == sorted(e[3] for e in expected)
    assert substring.remove_repeats(df.limit(0), digest=True).count() == 0


def test_windows_that_agree_in_half_their_hash_are_different(spark):
    r = np.random.default_rng(6)
    phrases = r.integers(1, 1 << 63, (50_000, 6)).astype("U19")

    def hashed(words):
        data = np.frombuffer(" ".join(words).encode(), np.uint8)
        return word_hashes(data, *word_bounds(data))

    least = np.argmin(window_hashes(hashed(phrases.ravel()), 6)[::6])
    names = np.array([f"w{i}" for i in range(1000)])
    ends = r.integers(0, 1000, (400_000, 7))
    phrase, known = hashed(phrases[least]), hashed(names)
    full = window_hashes(np.hstack([np.tile(phrase, (len(ends), 1)), known[ends]]).ravel(), 13)[::13].astype(np.uint32)
    order = np.argsort(full, kind="stable")
    a = np.flatnonzero(np.diff(full[order]) == 0)[0]
    docs = [(i, " ".join([*phrases[least], *names[ends[order[a + i]]]])) for i in range(2)]
    assert docs[0][1] != docs[1][1]
    # One block of texts compares whole hashes, so each document gets a partition.
    found = substring.remove_repeats(spark.createDataFrame(docs, DOCS).repartitionByRange(2, "doc_id"))
    assert sorted(map(tuple, found.collect())) == docs


def test_spans_count_only_if_their_source_has_the_words(spark):
    words = [f"w{i}" for i in range(40)]
    df = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(["x", *words[:20]]))], DOCS)
    spans = substring.long_spans(substring.repeated_stretches(df))
    assert [(s["start"], s["size"], s["source_start"]) for s in spans.collect()] == [(1, 8, 0)]
    assert {r["doc_id"]: r["text"] for r in substring.cut_spans(df, spans).collect()}[2] == "x"
    wrong = spans.withColumn("source_start", F.lit(3).cast("bigint"))
    assert sorted(substring.cut_spans(df, wrong).collect()) == sorted(df.collect())


def test_text_statistics(spark):
    rows = [("a b c a b c\nx # y\nx # y\n\n\n",), ("ÉÉ <a>|",), (None,), ("a a a a",)]
    found = rules.text_statistics(spark.createDataFrame(rows, "text string")).select("counts.*").collect()
    assert [tuple(r)[:5] for r in found] == [(12, 12, 2, 1, 12), (2, 6, 3, 0, 0), (0, 0, 0, 0, 0), (4, 4, 0, 0, 4)]


def test_a_decision_list_finds_its_rule():
    r = np.random.default_rng(0)
    x = {"a": r.random(900), "b": r.random(900)}
    bad = (x["a"] > 0.7) & (x["b"] <= 0.5)
    learned = rules.learn_decision_list(x, bad, precision=0.9)
    held = np.any([rules._holds(rule, x) for rule in learned], axis=0)
    assert (held == bad).mean() > 0.97
    assert rules.learn_decision_list(x, np.zeros(900, bool)) == []


def test_the_network_learns_a_pattern_anywhere_in_a_text():
    r = random.Random(2)
    plain = ["".join(r.choices("abcde ", k=r.randint(0, 300))) for _ in range(400)]
    labels = [i % 2 for i in range(400)]
    made = [t if y else t[: len(t) // 2] + "#%#" + t[len(t) // 2 :] for t, y in zip(plain, labels)]
    net = convnet.ByteConvNet.new().fit([t.encode() for t in made[:300]], labels[:300])
    right = [(net.score(t.encode()) >= 0.5) == bool(y) for t, y in zip(made[300:], labels[300:])]
    assert np.mean(right) > 0.95
    far = b"ab" * convnet.CHUNK
    assert net.score(far + b"#%#" + far) < 0.5 < net.score(far)


def test_scores_keep_rows_and_handle_nulls(spark):
    df = spark.createDataFrame([(1, None, 5), (1, "", 6)], "id int, text string, score int")
    found = convnet.score_texts(df, convnet.ByteConvNet.new()).collect()
    assert found[0]["score"] == found[1]["score"] and 0 <= found[0]["score"] <= 1


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_packed_pieces_restore_the_ids(spark, texts):
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    odd = [*texts, (500, "I'll pay 12 € 😀 İSTANBUL Ως é"), (501, "long " * 300)]
    pieces = packing.pack_documents(spark.createDataFrame(odd, DOCS), path, length=64).orderBy("sequence_id", "offset").collect()
    at = 0
    for p in pieces:  # no gap and no overlap
        assert (p["sequence_id"] * 64 + p["offset"], len(p["ids"])) == (at, 4 * p["length"])
        at += p["length"]
    found, document = [], []
    for p in pieces:
        assert p["start"] == len(document)
        document += np.frombuffer(p["ids"], "<u4").tolist()
        if len(document) == p["doc_tokens"]:
            found.append((str(p["doc_id"]), document))
            document = []
    expected = [(str(i), [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in odd]
    assert sorted(found) == sorted(expected)


def test_added_tokens_in_a_text_keep_their_ids():
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    # Made up for the test: texts that hold the tokenizer's own marks, whole and damaged.
    texts = ["a <|endoftext|> b", "One<|startoftext|><|endoftext|>TWO's", "<|ENDOFTEXT|> <|endoftext|", "<|endoftext|>", "é<|endoftext|>\u0301 x", "<<|endoftext|>>", "plain"]
    ids, bounds = packing.WordIds(Path(path).read_text(encoding="utf-8")).encode([t.encode() for t in texts], 2)
    found = [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
    assert found == [[*tokenizer.encode(t, add_special_tokens=False).ids, 2] for t in texts]
    assert found[0] == [320, 49407, 321, 2]


def test_the_curve_visits_neighbours():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    order = np.argsort(packing.hilbert_keys(points, 3))
    assert (np.abs(np.diff(points[order], axis=0)).sum(axis=1) == 1).all()


def test_cuts_are_minimax():
    r = np.random.default_rng(4)
    for _ in range(50):
        sizes, shards = r.integers(0, 30, r.integers(1, 12)), int(r.integers(1, 5))
        cuts = sharding.contiguous_cuts(sizes, shards)
        best = [0 if not i else 10**9 for i in range(len(sizes) + 1)]
        for _ in range(shards):
            best = [min(max(best[j], sizes[j:i].sum()) for j in range(i + 1)) for i in range(len(sizes) + 1)]
        assert max(sizes[a:b].sum() for a, b in zip([0, *cuts], cuts)) == best[-1]
        assert cuts == sorted(cuts) and len(cuts) == shards


def test_shards_keep_equal_texts_together(spark, texts):
    rows = sharding.shard_documents(spark.createDataFrame(texts, DOCS), 4).collect()
    assert sorted(r["size"] for r in rows) == sorted(len((t or "").encode()) + 16 for _, t in texts)
    assert len({(r["text_crc32"], r["shard"]) for r in rows}) == len({r["text_crc32"] for r in rows})
    for shard in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_documents(spark.createDataFrame([], DOCS), 4).count() == 0


def test_archives_give_the_pages_back(spark, tmp_path):
    fake = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    html = ["<p>é</p>", "", None, "ends\r\n", "\r\n\r\nWARC/1.1", f"x\r\n\r\n{fake}", f"{fake}\r\n\r\n", "<p>é</p>", "a\r\n\r\n\r\n"]
    rows = [(i, f"http://x/{i}", h) for i, h in enumerate(html)]
    warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), f"{tmp_path}/out", records_per_file=4)
    found = {r["id"]: r for r in warc.read_archives(spark, f"{tmp_path}/out", payload=True).collect()}
    assert len(found) == len(rows)
    for i, _, h in rows:
        r, first = found[f"<urn:page:{i}>"], min(j for j, x in enumerate(html) if (x or "") == (h or ""))
        assert (r["type"], r["refers_to"]) == (("response", None) if first == i else ("revisit", f"<urn:page:{first}>"))
        assert r["bytes"] == len((h or "").encode())
        assert first != i or r["payload"] == (h or "").encode()


def test_archived_payload_full_of_false_records(spark, tmp_path):
    # made-up page: each false record claims to last to the end of the payload
    html = "".join(f"\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: {(20_000 - i) * 40}" for i in range(20_000))
    warc.write_archives(spark.createDataFrame([(1, "u", html), (2, "u", "b")], "page_id bigint, url string, html string").coalesce(1), f"{tmp_path}/out")
    found = {r["id"]: r["payload"] for r in warc.read_archives(spark, f"{tmp_path}/out", payload=True).collect()}
    assert found == {"<urn:page:1>": html.encode(), "<urn:page:2>": b"b"}


def test_no_pages_no_records(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), f"{tmp_path}/out")
    assert warc.read_archives(spark, f"{tmp_path}/out").collect() == []


def test_url_parts_and_rules(spark):
    cases = [
        ("http://WWW.Example.com/en/a?b=1#c", "www.example.com", "/en/a", "www.example.com/en/"),
        ("https://m.example.com/en/", "m.example.com", "/en/", "example.com/en/"),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/"),
        ("https://a.com", "a.com", "", None),
        ("x.com/", "", "", None),
        (None, "", "", None),
        ("ftp://h?q/r", "h", "", None),
    ]
    pages = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "page_id int, url string")
    given = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/")]
    found = urls.judge_urls(pages, given, urls.label_by_terms(pages, ["none"])).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"]) for r in found] == [c[1:] for c in cases]
    assert [r["verdict"] for r in found] == ["allow", "block", *["allow"] * 5]


def test_url_trees_learn_from_labels(spark):
    rows = [(i, f"http://{'win-now' if i % 3 == 0 else 'paper'}{i}.org/{i}") for i in range(300)]
    pages = spark.createDataFrame(rows, "page_id int, url string")
    labelled = pages.where("page_id < 200").select("url", (F.col("page_id") % 3 == 0).cast("int").alias("label"))
    found = urls.judge_urls(pages, [], labelled).collect()
    assert all((r["verdict"] == "block") == (r["page_id"] % 3 == 0) for r in found)


def test_trees_judge_hosts_that_they_have_not_seen(spark):
    rows = [(f"http://{'win-' if i % 4 == 0 else ''}site{i // 4}.{'net' if i % 4 == 0 else 'org'}/{i}", int(i % 4 == 0)) for i in range(400)]
    found = {r["label"]: (r["n_urls"], r["n_right"]) for r in urls.accuracy_on_new_hosts(spark.createDataFrame(rows, "url string, label int")).collect()}
    assert sorted(found) == [0, 1] and all(right == n < 200 for n, right in found.values())


def test_samples_hold_long_texts_and_stay_within_their_bytes(spark):
    docs = spark.createDataFrame([(i, "x" * (300_000 if i < 5 else i), i) for i in range(40)] + [(40, None, 1), (None, "y", 1)], "doc_id long, text string, label int")
    marks = spark.createDataFrame([(i, i % 2) for i in range(41)] + [(7, None), (None, 1)], "doc_id long, quality int")
    texts = labelled.labelled_texts(docs, marks, "quality", 100)
    free = {i for i in range(40) if zlib.crc32(str(i).encode()) % 5}
    assert {r["doc_id"] for r in texts.collect()} == free
    every = labelled.collect_texts(texts, 10_000_000)
    assert sorted(len(t) for t, _ in every) == sorted(300_000 if i < 5 else i for i in free)
    some = labelled.collect_texts(texts, 301_000)
    assert sum(len(t) for t, _ in some) <= 301_000 and len(some) == len(free) - sum(i < 5 for i in free) + 1
    assert labelled.collect_texts(texts.limit(0), 10) == []


def test_linked_vectors(spark):
    r = np.random.default_rng(6)
    base = r.normal(size=(40, 16))
    near = np.concatenate([base, base[:12] + r.normal(size=(12, 16)) * 0.1, base[:1] + r.normal(size=(60, 16)) * 0.08])
    rows = [(i, v.tolist()) for i, v in enumerate(near)] + [(200, near[3].tolist()), (201, (near[3] * 2).tolist())]
    odd = [(300, None), (301, [0.0] * 16), (302, [float("nan")] * 16), (303, [None, 1.0]), (304, [])]
    found = {x["vec_id"]: x for x in vectors.near_duplicates(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>"), 0.9).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in rows}
    least = reach(list(unit), lambda a, b: unit[a] @ unit[b] >= 0.9)
    links = {a: sum(unit[a] @ unit[b] >= 0.9 for b in unit if b != a) for a in unit}
    assert sum(found[i]["n_links"] for i in unit) >= 0.95 * sum(links.values())
    assert {i: found[i]["component_id"] for i in unit} == least
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i, _ in odd)


@pytest.mark.parametrize("block", [7, 64])
def test_crowded_lists_are_compared_in_tiles(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK", block)
    monkeypatch.setattr(vectors, "TASK_BYTES", 1)
    r = np.random.default_rng(8)
    centre = r.normal(size=(3, 8))
    unit = np.concatenate([c + r.normal(size=(n, 8)) * 0.25 for c, n in zip(centre, (90, 40, 5))])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(unit)], "vec_id bigint, embedding array<double>")
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    found = {x["vec_id"]: x for x in vectors.near_duplicates(df, 0.9, nearest=30, shared=1).collect()}
    assert [found[i]["n_links"] for i in range(len(unit))] == (linked.sum(axis=1) - 1).tolist()
    least = reach(list(range(len(unit))), lambda a, b: linked[a, b])
    assert {i: found[i]["component_id"] for i in range(len(unit))} == least
    assert vectors.near_duplicates(df.limit(0), 0.9).collect() == []


def test_subwords_equal_the_library(spark, texts):
    model = Path(tokenizer_file("piece_bpe_32k.model")).read_bytes()
    library = SentencePieceProcessor(model_proto=model)
    odd = [t for _, t in texts] + ["  two  spaces ", "日本語 😀\n\tx", "a" * 70, "    def f():", "...... ,,", "\x00 z"]
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(odd)], "id int, text string, ids string")
    encoded = subwords.encode_texts(df, model).cache()
    assert [r["ids"] for r in encoded.orderBy("id").collect()] == [None if t is None else library.encode(t) for t in odd]
    decoded = subwords.decode_ids(encoded.drop("text"), model).orderBy("id").collect()
    assert [r["text"] for r in decoded] == odd
    encoded.unpersist()
    assert subwords.encode_texts(df.limit(0), model).collect() == []


def test_long_words_equal_the_library():
    model = Path(tokenizer_file("piece_bpe_32k.model")).read_bytes()
    r = random.Random(5)
    words = ["a" * 5000, "international" * 400, "日本語の" * 300, "".join(r.choices("abcdeinrst", k=100_000)), "".join(r.choices(["the", "ing", "Σ", "q", "\u200b"], k=9000))]
    codec, library = subwords.PieceCodec(model), SentencePieceProcessor(model_proto=model)
    for text in [*words, " ".join(words[:3]) + " short"]:
        assert codec.encode([text.encode()])[0].tolist() == library.encode(text)
