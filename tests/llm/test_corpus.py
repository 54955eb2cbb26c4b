"""Corpus operators against brute-force versions on small tables with odd rows: nulls, empty and long texts, repeated rows.
All texts are made up for the tests."""

import hashlib
import random
import zlib

import numpy as np
import pytest
import regex
import tiktoken

from jangbu.llm import bpe, links, merkle, mixing, packing, quality, sharding, simhash, toxicity, vectors

SCHEMA = "doc_id long, text string, source string, _draw int"  # the last one clashes with an inner name
LONG = " ".join(f"word{i % 977}" for i in range(20_000))


@pytest.fixture(scope="module")
def rows():
    r = random.Random(3)
    some = lambda n: " ".join(r.choice("ash birch cedar elm fir oak pine yew".split()) + str(r.randint(0, 99)) for _ in range(n))
    shared = some(60)
    texts = [None, "", " \n\t", "x", LONG, LONG, LONG + " end", *[some(r.randint(1, 200)) for _ in range(40)]]
    texts += [f"{some(20)} {shared} {some(30)}" for _ in range(5)]
    return [(i, t, [None, "a", "b", "hot", "hot"][i % 5], 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def encoding():
    ranks = bpe.read_ranks(bpe.rank_path())
    return tiktoken.Encoding("own", pat_str=bpe.WORDS, mergeable_ranks=ranks, special_tokens={})


def test_encoder_equals_tiktoken(encoding):
    r = random.Random(1)
    texts = ["", "aaaaaaa", "a" * 1001, " \n\n\t x", "한국어 텍스트 😀", *["".join(r.choices("aAbt h1.é한\n", k=r.randint(1, 200))) for _ in range(500)]]
    replay = bpe.MergeReplay(bpe.read_ranks(bpe.rank_path()))
    for text, ids in zip(texts, bpe.Encoder(replay).encode(texts)):
        assert ids.tolist() == encoding.encode_ordinary(text)
        assert replay.decode(ids) == text.encode()


def test_packing_cuts_words_like_the_encoder_and_in_one_search():
    r = random.Random(2)
    texts = ["it's 's don't we'll 'S '", " \n\n\t x  y ", "a\u3000b \x1c한국어 😀", *["".join(r.choices("aAbt1.'sredé한\n\t  ", k=r.randint(1, 200))) for _ in range(2000)]]
    for text in texts:
        assert regex.findall(packing.WORDS, text) == regex.findall(bpe.WORDS, text)
    # Only white space needs a look ahead; all other cases are in the first group.
    assert packing.WORDS.split(")|", 1)[0].startswith("(?:") and "(?!" not in packing.WORDS[: packing.WORDS.rindex(")|\\s+")]


def test_packed_rows_hold_every_token_once(docs, rows, encoding):
    parts, used = {}, 0
    for row in packing.packed(docs.select("doc_id", "text"), bpe.rank_path(), width=64).collect():
        used += 1
        assert len(row.ids) == 64 and row.segment_ends[-1] == row.n_tokens
        for k, (doc, start) in enumerate(zip(row.doc_ids, row.doc_starts)):
            a, b = row.segment_ends[k : k + 2]
            assert row.positions[a:b] == list(range(b - a))
            parts.setdefault(doc, {})[start] = row.ids[a:b]
    for doc, text, *_ in rows:
        assert [i for _, ids in sorted(parts.get(doc, {}).items()) for i in ids] == encoding.encode_ordinary(text or "")


def test_best_fit_takes_the_fullest_row():
    assert packing.best_fit(np.array([6, 5, 4, 3, 2]), 10).tolist() == [0, 1, 0, 1, 1]


def test_mix_reaches_targets(spark, docs, rows):
    size = {s: sum(len((t or "").split()) for _, t, source, _ in rows if source == s) for s in (None, "a", "b", "hot")}
    got = {r.source: r for r in mixing.source_targets(docs.select("source", mixing.word_count("text").alias("size"))).collect()}
    # Brute force: share out what is left among sources below their cap until none is above it.
    weight, cap = dict(zip(["a", "b", "hot", None], [3, 1, 2, 3])), {s: 2 * n for s, n in size.items()}
    full: set = set()
    while True:
        left = 1.5 * sum(size.values()) - sum(cap[s] for s in full)
        target = {s: cap[s] if s in full else left * weight[s] / sum(w for x, w in weight.items() if x not in full) for s in size}
        over = {s for s in size if s not in full and target[s] > cap[s]}
        if not over:
            break
        full |= over
    assert {s: r.source_size for s, r in got.items()} == size
    assert {s: r.target for s, r in got.items()} == pytest.approx(target)
    mix = mixing.mixed(docs)
    assert mix.columns == docs.columns
    copies = {r.doc_id: r["count"] for r in mix.groupBy("doc_id").count().collect()}
    assert max(copies.values()) <= 2
    assert mixing.mixed(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shards_match_the_mixture(spark):
    table = [(i if i % 7 else None, "hot" if i % 3 else None, zlib.crc32(str(i).encode())) for i in range(500)] + [(1, "hot", 5)] * 3
    rows = spark.createDataFrame(table, "doc_id long, source string, text_crc32 long")
    placed = sharding.interleaved(rows, shards=6).collect()
    by = [sorted(r.slot for r in placed if r.shard == s) for s in range(6)]
    assert all(slots == list(range(len(slots))) for slots in by)
    assert sum(map(len, by)) == len(table) and max(map(len, by)) - min(map(len, by)) <= 1
    hot = [sum(r.source == "hot" for r in placed if r.shard == s) for s in range(6)]
    assert max(hot) - min(hot) <= 2


def test_search_keys_meet_within_three_bits():
    r = random.Random(2)
    marks = [r.getrandbits(64) for _ in range(300)]
    near = [m ^ sum(1 << b for b in r.sample(range(64), r.randint(0, 3))) for m in marks]
    keys = [simhash.search_keys(np.array(x, dtype=np.uint64).view(np.int64)) for x in (marks, near)]
    assert all(set(a.tolist()) & set(b.tolist()) for a, b in zip(*keys))


def test_near_copies_are_grouped(docs, rows):
    marks = {i: simhash.fingerprint((t or "").encode()) % 2**64 for i, t, *_ in rows}
    group = {i: i for i in marks}
    for _ in marks:
        group = {i: min(group[j] for j in marks if (marks[i] ^ marks[j]).bit_count() <= 3) for i in marks}
    kept = simhash.without_near_copies(docs)
    assert kept.columns == docs.columns or set(kept.columns) == set(docs.columns)
    assert {r.doc_id for r in kept.collect()} == set(group.values())


def test_blocks_of_a_hot_key_lose_no_link(spark):
    rows = spark.createDataFrame([(i, 1) for i in range(40)], "node long, key long")
    near = lambda a, b: np.abs(a["node"].to_numpy()[:, None] - b["node"].to_numpy()[None, :]) == 1
    found = links.compare_blocks(rows, "key", near, size=7)
    counts = {r.node: r.n for r in found.groupBy("node").agg({"links": "sum"}).toDF("node", "n").collect()}
    assert counts == {i: 1 if i in (0, 39) else 2 for i in range(40)}
    groups = links.connected(found.selectExpr("node a", "lowest b")).collect()
    assert {(r.node, r.component) for r in groups} == {(i, 0) for i in range(40)}


def test_vector_links_equal_brute_force(spark):
    r = np.random.default_rng(4)
    base = r.standard_normal((30, 16))
    points = np.concatenate((base, base[:10] + 0.03 * r.standard_normal((10, 16)), base[:3], base[:3]))
    table = [(i, p.tolist(), i % 2) for i, p in enumerate(points)]
    odd = [(100, None, 0), (101, [0.0] * 16, 0), (102, [float("nan")] * 16, 0), (103, points[0].tolist(), None), (104, [None] * 16, 1)]
    found = vectors.with_links(spark.createDataFrame(table + odd, "vec_id long, embedding array<double>, label int")).collect()
    got = {x.vec_id: x.n_links for x in found if x.n_links}
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    same = (unit @ unit.T >= 0.98) & (np.arange(46)[:, None] % 2 == np.arange(46) % 2)
    assert len(found) == 46 + len(odd)
    assert all(x.component_id == np.flatnonzero(same[x.vec_id]).min() for x in found if x.vec_id < 46)
    assert got == {i: int(n) - 1 for i, n in enumerate(same.sum(axis=1)) if n > 1}


def test_fingerprints_show_equality_and_edits(spark):
    table = [(1, "one two\nthree\n\nfour", "one two\nthree!\n\nfour"), (2, "", ""), (3, "a\n\n\nb", "a\n\nb")]
    a, b = merkle.branches("a"), merkle.branches("b")
    out = spark.createDataFrame(table, "id int, a string, b string").select(
        (merkle.root(a) == merkle.root(b)).alias("same"), merkle.edited_paragraphs(a, b).alias("at"),
        merkle.likeness(merkle.fingerprint("a"), merkle.fingerprint("a")).alias("self"),
    ).collect()
    assert [r.same for r in out] == [False, True, False]
    assert [tuple(x) for x in out[0]["at"]] == [(0, 1)]
    assert {r.self for r in out} == {1.0}


def test_likeness_outlasts_an_added_word(spark):
    words = [f"w{i}" for i in range(200)]
    table = [(" ".join(words), " ".join(words[:2] + ["added"] + words[2:])), ("a b", "a  b "), ("a b", " \n")]
    near = spark.createDataFrame(table, "a string, b string").select(merkle.likeness(merkle.fingerprint("a"), merkle.fingerprint("b")).alias("near"))
    added, spaced, blank = (r.near for r in near.collect())
    assert added > 0.9 and spaced == 1 and blank == 0


def test_next_document_wraps_around(spark):
    docs = spark.createDataFrame([(i, str(i)) for i in (3, 5, 4000, 9000)], "doc_id long, text string")
    assert {r.doc_id: r.next_text for r in merkle.with_next(docs).collect()} == {9000: "4000", 4000: "5", 5: "3", 3: "9000"}


def made_up(seed: int, marks: list[str], n: int = 300) -> tuple[list[str], list[int]]:
    r = random.Random(seed)
    texts, labels = [], []
    for i in range(n):
        words = ["".join(r.choices("abcdefgh", k=r.randint(2, 7))) for _ in range(r.randint(5, 120))]
        if i % 3 == 0:
            words[r.randrange(len(words))] = r.choice(marks)
        texts.append(" ".join(words))
        labels.append(int(i % 3 == 0))
    return texts, labels


def test_toxicity_on_unseen_texts():
    marks = ["zorkish", "quaxly", "vumpo"]  # stand for insults
    net = toxicity.fit(*made_up(1, marks))
    texts, labels = made_up(2, marks)
    assert ((net.probabilities(texts) >= 0.5) == np.array(labels)).mean() > 0.95
    assert net.probabilities([None, ""]).shape == (2,)
    assert toxicity.fit(["a"], [0]).probabilities(["a", None]).max() < 0.5


def test_quality_on_unseen_texts():
    def written(seed):
        """Sentences (good), every third text as a list of cells (junk)."""
        r = random.Random(seed)
        texts, labels = made_up(seed, ["x"])
        ends = lambda t: "".join(w.capitalize() + r.choice([". ", "! ", " "]) if r.random() < 0.2 else w + r.choice([" ", " ", ", "]) for w in t.split())
        return [" | ".join(ends(t).split()) if v else ends(t) for t, v in zip(texts, labels)], [1 - v for v in labels]

    model = quality.fit(*written(1))
    texts, labels = written(2)
    assert np.mean([(model.score(t) >= 0.3) == v for t, v in zip(texts, labels)]) > 0.95
    assert model.score(None) == model.score("")


def test_digests_of_odd_texts(spark, docs, rows):
    def digests(block, encoded, replay):
        yield block[["doc_id"]].assign(sha=[hashlib.sha256(replay.decode(ids)).hexdigest() for ids in encoded])

    got = {r.doc_id: r.sha for r in bpe.with_tokens(docs.select("doc_id", "text"), digests, "doc_id long, sha string", bpe.rank_path()).collect()}
    assert got == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t, *_ in rows}
