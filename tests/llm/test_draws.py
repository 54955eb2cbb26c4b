"""Search for inner products, token alignment and importance resampling against brute-force versions, on small tables with odd
rows. All texts and vectors are made up for the tests."""

import hashlib
import json
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from jangbu.llm import alignment, products, resampling


def text_rows():
    r = random.Random(4)
    words = "Ash birch ÇEDAR elm fir42 oak pine yew 한국어 naïve don't".split()
    some = lambda n: " ".join(r.choice(words) + r.choice(["", ",", ".", str(r.randint(0, 9))]) for _ in range(n))
    texts = [None, "", " ", "\n\t ", "x", "▁ odd ▁", "<|endoftext|> <s> <0x41>", "😀😀 é́", "a" * 3000, "ab" * 3001, "=" * 777]
    texts += [some(r.randint(1, 60)) for _ in range(60)] + [some(20)] * 3 + [some(9000)]
    return [(i, t, 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("texts"))
    spark.createDataFrame(text_rows(), "doc_id long, text string, row int").repartition(3).write.parquet(f"{folder}/documents.parquet")
    target = [(1, "Oak pine, oak pine yew"), (2, None), (3, "fir42 한국어"), (4, "")]
    spark.createDataFrame(target, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def vector_rows(kind):
    r = np.random.default_rng(5)
    if kind == "even":
        v = r.standard_normal((700, 8))
        v /= np.linalg.norm(v, axis=1)[:, None]
    else:
        v = r.standard_normal((700, 8)) * r.pareto(1.0, 700)[:, None]
    rows = [[i, x.tolist()] for i, x in enumerate(v.astype(np.float32))]
    for i in range(300, 400):
        rows[i][1] = rows[50][1]  # one vector many times, a query among them
    odd = {0: None, 1: [math.nan] * 8, 2: [None] * 8, 3: [math.inf] + [0.0] * 7, 4: [], 5: [0.5, -0.25], 100: [0.0] * 8}
    for i, x in odd.items():
        rows[i][1] = x
    return [tuple(x) for x in rows] + [(None, [1.0] * 8)]


@pytest.mark.parametrize("kind", ["even", "skewed"])
def test_top_products_equal_all_products(spark, monkeypatch, kind):
    monkeypatch.setattr(products, "LONGEST", 64)
    monkeypatch.setattr(products, "CHUNK", 32)
    rows = vector_rows(kind)
    whole = {
        i: [math.floor(256 * c) for c in x] + [0] * (8 - len(x))
        for i, x in rows if i is not None and x is not None and all(c is not None and math.isfinite(c) for c in x)
    }
    want = []
    for q in [i for i in whole if i % 50 == 0]:
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    found = products.top_products(vectors, vectors.where("vec_id % 50 = 0"))
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_top_products_beyond_doubles_and_empty_tables(spark):
    vectors = spark.createDataFrame([(1, [2.0**30, 1.0]), (2, [2.0**30, 3.0]), (3, [-(2.0**90), 0.0])], "vec_id long, embedding array<double>")
    best = {(r.query_id, r.vec_id): r.score for r in products.top_products(vectors, vectors, steps=1).collect()}
    assert best == {(1, 2): 2**60 + 3, (2, 1): 2**60 + 3, (1, 3): -(2**63), (2, 3): -(2**63), (3, 1): -(2**63), (3, 2): -(2**63)}
    assert products.top_products(vectors.limit(0), vectors).count() == 0
    assert products.top_products(vectors, vectors.limit(0)).count() == 0


def test_alignment_equals_plain_alignment(spark, documents):
    folder = os.environ["TOKENIZER_DIR"]
    a_side = Tokenizer.from_file(f"{folder}/{alignment.BYTE_FILE}")
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/{alignment.PIECE_FILE}")
    chars = alignment.printable_bytes()
    a_bytes = {i: bytes(chars[c] for c in t) for t, i in json.load(open(f"{folder}/{alignment.BYTE_FILE}"))["model"]["vocab"].items() if i < 50256}
    b_text = lambda i: bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i) else b_side.id_to_piece(i).replace("▁", " ").encode()
    groups, links = {}, {}
    for doc, text, _ in text_rows():
        groups[doc] = []
        if text:
            a, b = a_side.encode(" " + text, add_special_tokens=False).ids, b_side.encode(text)
            if b"".join(map(b_text, b)) == b" " + text.encode():
                at, i, j, left, right = [0, 0], 0, 0, [], []
                while i < len(a) or j < len(b):
                    if at[0] <= at[1]:
                        left.append(a[i]); at[0] += len(a_bytes[a[i]]); i += 1
                    else:
                        right.append(b[j]); at[1] += len(b_text(b[j])); j += 1
                    if at[0] == at[1]:
                        groups[doc].append((left, right)); left, right = [], []
        links[doc] = Counter((x, y) for left, right in groups[doc] for x in left for y in right)
    counts = Counter(pair for found in links.values() for pair in found)
    highest = defaultdict(int)
    for (x, _), n in counts.items():
        highest[x] = max(highest[x], n)
    for row in alignment.document_alignment(spark, documents).collect():
        g, held = groups[row.doc_id], links[row.doc_id]
        listed = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g)
        assert (row.n_a, row.n_b, row.n_groups) == (sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g))
        assert row.n_links == sum(held.values())
        assert row.n_best == sum(n for pair, n in held.items() if counts[pair] == highest[pair[0]])
        assert row.count_sum == sum(n * counts[pair] for pair, n in held.items())
        assert row.groups_sha256 == (hashlib.sha256(listed.encode()).hexdigest() if g else "")
    assert sum(map(bool, groups.values())) > 60


def test_rare_pairs_are_looked_up_by_a_join(spark, scratch_dir):
    rows = [(i, [1, 2, 10 + i % 7, 100 + i], [1, 2, 1, 3]) for i in range(40)] + [(40, [], [])]
    spark.createDataFrame(rows, "row long, pairs array<long>, times array<int>").write.parquet(f"{scratch_dir}/links")
    linked = spark.read.parquet(f"{scratch_dir}/links")
    counts = Counter(p for _, pairs, _ in rows for p in pairs)
    want = {row: sum(n * counts[p] for p, n in zip(pairs, times)) for row, pairs, times in rows if pairs}
    for most in (0, 2, 9, 1000):
        assert {r.row: r.count_sum for r in alignment.rated_links(linked, most).collect()} == want


def test_aligned_tokens_come_back_whole(spark, documents):
    folder = os.environ["TOKENIZER_DIR"]
    files = [f"{folder}/{name}" for name in (alignment.BYTE_FILE, alignment.PIECE_FILE)]
    texts = {i: t for i, t, _ in text_rows()}
    side = alignment.ByteSide(open(files[0], "rb").read())
    for row in alignment.token_groups(spark.read.parquet(f"{documents}/documents.parquet"), *files).collect():
        assert (sum(row.a_sizes), sum(row.b_sizes)) == (len(row.a_ids), len(row.b_ids))
        assert not row.a_ids or side.encoder.decode_bytes(row.a_ids).decode() == " " + texts[row.doc_id]


def runs_of(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words + [" ".join(x) for x in zip(words, words[1:])]


def test_draw_equals_plain_resampling(spark, documents, monkeypatch):
    monkeypatch.setattr(resampling, "BLOCK_BYTES", 500)  # long texts in many pieces; ignored by reused workers, as it may be
    bucket = lambda run: zlib.crc32(run.encode()) % 10000
    rows = text_rows()
    s = Counter(bucket(r) for _, t, _ in rows for r in runs_of(t))
    t = Counter(bucket(r) for text in ("Oak pine, oak pine yew", "fir42 한국어") for r in runs_of(text))
    S, T = s.total(), t.total()
    want = {}
    for doc, text, _ in rows:
        found = runs_of(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (S + 10000) / ((s[b] + 1) * (T + 10000)))) for b in map(bucket, found)]
        h = int(hashlib.sha256(f"7:{doc}".encode()).hexdigest()[:8], 16)
        weight = sum(gains) // len(gains) if gains else 0
        want[doc] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((-x[2], doc) for doc, x in want.items() if x[0] >= 39)
    for rank, (_, doc) in enumerate(able[: 25 * len(able) // 100], 1):
        want[doc][3] = rank
    assert {r[0]: list(r[1:]) for r in resampling.document_draw(spark, documents).collect()} == want
    docs = spark.read.parquet(f"{documents}/documents.parquet")
    kept = resampling.resampled(docs, spark.read.parquet(f"{documents}/benchmark.parquet")).collect()
    assert {r.doc_id for r in kept} == {doc for doc, x in want.items() if x[3]} and kept[0].row == 1
    assert resampling.resampled(docs.limit(0), docs.limit(0)).count() == 0


def test_runs_with_equal_hashes_stay_apart(monkeypatch):
    monkeypatch.setattr(resampling.xxhash, "xxh64_intdigest", lambda run: len(run) % 3)
    runs = [f"w{i % 50}".encode() for i in range(400)]
    table = resampling.Runs(runs)
    assert len({(slot, run) for slot, run in zip(table.slots.tolist(), runs)}) == 50 == len(set(table.slots.tolist()))
    assert [table.counts[slot] for slot in table.slots] == [8] * 400
    assert table.buckets[table.slots].tolist() == [zlib.crc32(run) % 10000 for run in runs]


def test_long_texts_keep_every_run(monkeypatch):
    monkeypatch.setattr(resampling, "BLOCK_BYTES", 50)
    text = " ".join(f"w{i}" for i in range(500))
    assert sorted(run for piece in resampling.pieces(text) for run in piece) == sorted(r.encode() for r in runs_of(text))
