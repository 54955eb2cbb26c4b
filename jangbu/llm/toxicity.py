"""Toxicity of documents by a bidirectional gated recurrent network with attention pooling, in numpy.

A word's input is the sum of a vector of its own and those of its character sequences (with marked word ends), so unseen
forms of a known stem are recognised. Two gated recurrent layers read a window of words in both directions; attention
weights pool their states into one score. All windows of a text, each overlapping the next by a quarter, are scored, and the
highest one decides, so a single insult in a long text is found.

The labels tell whether a text is toxic, not where. Fitting takes the word of each toxic text whose form or stem is most
typical of toxic texts, in its own window and among words of clean texts. Of the clean texts it takes random windows, and
those that the network finds worst so far.

Odd rows: a null text counts as empty; an empty text is scored as a window without words. With one label value known,
every text gets its share. Texts of any length are scored whole. Repeated rows get equal scores.
"""

from __future__ import annotations

import itertools
import pickle
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jangbu.llm.batches import small_batches
from jangbu.llm.labelled import held_out, sample
from jangbu.sources.tables import read_table

WINDOW = 32
STRIDE = 24
WORD_ROWS, GRAM_ROWS = 1 << 14, 1 << 16
GRAM_BYTES = 5
SIZE, STATES = 12, 8
# Windows that run through the network together, and words of text whose inputs are made together.
BATCH = 512
BLOCK_WORDS = 400_000
# Words whose inputs a worker keeps for the next texts; beyond that it starts anew.
MOST_WORDS = 400_000
# Steps of a fit, whatever the number of texts, and their size.
STEPS, ROUNDS, EXAMPLES, RATE = 120, 3, 192, 0.015
LEAST_TEXTS = 4
# Most texts of each label value that a fit uses, and their most characters.
FIT_ROWS, FIT_CHARS = 600, 5000
SEED = 9
THRESHOLD = 0.5
WORD = regex.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


class Numbers(dict):
    """Numbers words from 1 as they are first asked for; 0 is the blank that fills up short windows."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self) + 1
        return number


def inputs_of(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Table row of each word; table rows of all its character sequences in a row, and where each word's begin."""
    coded = [b"^%b$" % w.encode() for w in words]
    own = np.fromiter(map(zlib.crc32, coded), dtype=np.int64, count=len(coded)) % WORD_ROWS
    lengths = np.fromiter(map(len, coded), dtype=np.int64, count=len(coded))
    text = np.frombuffer(b"".join(coded) + b"\0" * GRAM_BYTES, dtype=np.uint8).astype(np.uint64)
    code = text[: -GRAM_BYTES].copy()
    for i in range(1, GRAM_BYTES):
        code = code << np.uint64(8) | text[i : i - GRAM_BYTES]
    grams = (code * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.int64)
    # Sequences that reach over a word's end are left out; a short word has one of its own, at its first byte.
    ends = np.cumsum(lengths)
    inside = np.ones(len(grams), dtype=bool)
    for i in range(1, GRAM_BYTES):
        inside[np.maximum(ends - i, 0)[lengths > i]] = False
    first = ends - lengths
    short = lengths < GRAM_BYTES
    grams[first[short]] = own[short]
    inside[first] = True
    counts = np.maximum(lengths - GRAM_BYTES + 1, 1)
    return own, grams[inside], np.cumsum(counts) - counts


def summed_by(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ``rows``, and the sum of the ``values`` of each."""
    order = np.argsort(rows, kind="stable")
    ordered = rows[order]
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    return ordered[starts], np.add.reduceat(values[order], starts, axis=0)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Parameters by name in ``p``; calibration is the slope and offset of the curve from a text's score."""

    def __init__(self, seed: int = SEED):
        r = np.random.default_rng(seed)
        draw = lambda *shape, by: (r.standard_normal(shape) * by).astype(np.float32)
        self.p = {"word": draw(WORD_ROWS, SIZE, by=0.05), "gram": draw(GRAM_ROWS, SIZE, by=0.05), "out": draw(2 * STATES, by=0.3), "pool": draw(2 * STATES, by=0.3), "bias": np.zeros(1, np.float32)}
        for way in "fb":  # gates: update, reset, candidate
            self.p |= {f"{way}x": draw(SIZE, 3 * STATES, by=SIZE**-0.5), f"{way}h": draw(STATES, 3 * STATES, by=STATES**-0.5), f"{way}0": np.zeros(3 * STATES, np.float32)}
        self.calibration = (1.0, 0.0)

        self.forget()

    def forget(self) -> None:
        """Drop the inputs of the words met so far; they depend on the parameters."""
        self.number, self.known, self.filled = Numbers(), self.gates(np.zeros((1, SIZE), np.float32)), 1

    def vectors(self, own: np.ndarray, grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Input of each word, after a row of zeros for the blank."""
        out = np.zeros((len(own) + 1, SIZE), np.float32)
        if len(own):
            out[1:] = self.p["word"][own] + np.add.reduceat(self.p["gram"][grams], starts, axis=0)
        return np.tanh(out, out=out)

    def gates(self, table: np.ndarray) -> np.ndarray:
        """What each input adds to the gates of the two layers."""
        return np.stack([table @ self.p[f"{way}x"] + self.p[f"{way}0"] for way in "fb"])

    def run(self, gates_of: np.ndarray, windows: np.ndarray, keep: bool = False) -> tuple[np.ndarray, dict]:
        """Score of each window (rows of numbers into ``gates``). ``keep``: also what the gradient needs."""
        n, length = windows.shape
        states, steps = np.empty((length, n, 2 * STATES), np.float32), {}
        for k, way in enumerate("fb"):
            gates, recur = gates_of[k], self.p[f"{way}h"]
            h = np.zeros((n, STATES), np.float32)
            for t in range(length) if way == "f" else range(length - 1, -1, -1):
                x = gates[windows[:, t]]
                zr = sigmoid(x[:, : 2 * STATES] + h @ recur[:, : 2 * STATES])
                z, r = zr[:, :STATES], zr[:, STATES:]
                c = np.tanh(x[:, 2 * STATES :] + (r * h) @ recur[:, 2 * STATES :])
                if keep:
                    steps[way, t] = (h, z, r, c)
                h = h + z * (c - h)
                states[t, :, k * STATES : (k + 1) * STATES] = h
        weight = states @ self.p["pool"]
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        value = states @ self.p["out"]
        return (weight * value).sum(axis=0) + self.p["bias"][0], {"states": states, "weight": weight, "value": value, "steps": steps}

    def gradient(self, table: np.ndarray, windows: np.ndarray, features: tuple, target: np.ndarray) -> dict:
        """Gradient of the mean logistic loss by each parameter; of the tables, just the rows in use and theirs."""
        score, kept = self.run(self.gates(table), windows, keep=True)
        d = ((sigmoid(score) - target) / len(target)).astype(np.float32)
        states, weight, value = kept["states"], kept["weight"], kept["value"]
        pooled = (weight * value).sum(axis=0)
        by_value, by_weight = weight * d, weight * (value - pooled) * d
        g = {"bias": d.sum(keepdims=True), "out": np.einsum("tn,tns->s", by_value, states), "pool": np.einsum("tn,tns->s", by_weight, states)}
        by_state = by_value[..., None] * self.p["out"] + by_weight[..., None] * self.p["pool"]
        by_table = np.zeros_like(table)
        for k, way in enumerate("fb"):
            recur, length = self.p[f"{way}h"], windows.shape[1]
            g[f"{way}h"], by_gates = np.zeros_like(recur), np.zeros((len(table), 3 * STATES), np.float32)
            back = np.zeros((len(windows), STATES), np.float32)
            each = np.empty((length, len(windows), 3 * STATES), np.float32)
            for t in range(length - 1, -1, -1) if way == "f" else range(length):
                h, z, r, c = kept["steps"][way, t]
                dh = by_state[t, :, k * STATES : (k + 1) * STATES] + back
                dc = dh * z * (1 - c * c)
                drh = dc @ recur[:, 2 * STATES :].T
                dz, dr = dh * (c - h) * z * (1 - z), drh * h * r * (1 - r)
                dzr = np.concatenate((dz, dr), axis=1)
                back = dh * (1 - z) + drh * r + dzr @ recur[:, : 2 * STATES].T
                g[f"{way}h"][:, : 2 * STATES] += h.T @ dzr
                g[f"{way}h"][:, 2 * STATES :] += (r * h).T @ dc
                each[t] = np.concatenate((dzr, dc), axis=1)
            rows, sums = summed_by(windows.T.ravel(), each.reshape(-1, 3 * STATES))
            by_gates[rows] = sums
            g[f"{way}x"], g[f"{way}0"] = table.T @ by_gates, by_gates.sum(axis=0)
            by_table += by_gates @ self.p[f"{way}x"].T
        own, grams, starts = features
        by_input = (by_table * (1 - table * table))[1:]
        g["word"] = summed_by(own, by_input)
        g["gram"] = summed_by(grams, np.repeat(by_input, np.diff(np.append(starts, len(grams))), axis=0))
        return g

    def worst_windows(self, texts: list[str | None]) -> tuple[np.ndarray, list[np.ndarray]]:
        """Highest score of each text, and the score of each of its windows."""
        if len(self.number) > MOST_WORDS:
            self.forget()
        number, rows = self.number, []
        for text in texts:
            found = words_of(text)
            rows.append(windows_of(np.fromiter(map(number.__getitem__, found), dtype=np.int32, count=len(found))))
        new = list(itertools.islice(number, self.filled - 1, None))
        if new:
            if len(number) >= self.known.shape[1]:  # room for twice as many, so that few words are copied
                self.known = np.concatenate((self.known, np.zeros((2, len(number) + 1, 3 * STATES), np.float32)), axis=1)
            self.known[:, self.filled : len(number) + 1] = self.gates(self.vectors(*inputs_of(new))[1:])
            self.filled = len(number) + 1
        windows = np.concatenate(rows)
        scores = np.concatenate([self.run(self.known, windows[i : i + BATCH])[0] for i in range(0, len(windows), BATCH)])
        ends = np.cumsum([len(r) for r in rows])
        return np.maximum.reduceat(scores, np.append(0, ends[:-1])), np.split(scores, ends[:-1])

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic. Texts are taken in blocks of bounded size."""
        out, held, size = [], [], 0
        for text in texts:
            held.append(text)
            size += len(text or "") // 5
            if size > BLOCK_WORDS:
                out.append(self.worst_windows(held)[0])
                held, size = [], 0
        if held:
            out.append(self.worst_windows(held)[0])
        slope, offset = self.calibration
        return sigmoid(np.concatenate(out).astype(np.float64) * slope + offset) if out else np.zeros(0)


def windows_of(numbers: np.ndarray) -> np.ndarray:
    """All windows of a text's words; the last one is filled up with blanks."""
    count = max(1, -(-(len(numbers) - WINDOW + STRIDE) // STRIDE))
    padded = np.zeros((count - 1) * STRIDE + WINDOW, dtype=np.int32)
    padded[: len(numbers)] = numbers
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE]


def first_guess(texts: list[str], labels: np.ndarray) -> list[int]:
    """Place of the word in each text whose form or stem is most typical of toxic texts, by texts that have it."""
    seen: tuple[Counter, Counter] = (Counter(), Counter())
    forms = lambda w: {w, "^" + w[:4], "^" + w[:5]}
    for text, toxic in zip(texts, labels):
        seen[int(toxic)].update(set().union(*map(forms, set(words_of(text)))))
    share = labels.mean()
    lift = {f: (n - share * (n + seen[0][f])) / np.sqrt(share * (n + seen[0][f]) + 1) for f, n in seen[1].items()}
    out = []
    for text in texts:
        typical = [max(lift.get(f, 0) for f in forms(w)) for w in words_of(text)] or [0]
        out.append(int(np.argmax(typical)))
    return out


def common_rows(words: list[list[str]], least: int = LEAST_TEXTS) -> dict[str, np.ndarray]:
    """Which table rows words or sequences of at least ``least`` texts use. The others stay 0: a rare word would only
    serve to remember the text that it is from."""
    number = Numbers()
    texts = np.repeat(np.arange(len(words)), [len(set(w)) for w in words])
    used = np.fromiter((number[w] for found in words for w in set(found)), dtype=np.int64, count=len(texts)) - 1
    own, grams, starts = inputs_of(list(number))
    counts = np.diff(np.append(starts, len(grams)))
    place = np.repeat(starts[used] - (np.cumsum(counts[used]) - counts[used]), counts[used]) + np.arange(counts[used].sum())
    pairs = {"word": (texts, own[used], WORD_ROWS), "gram": (np.repeat(texts, counts[used]), grams[place], GRAM_ROWS)}
    return {k: np.bincount(np.unique(t * size + row) % size, minlength=size) >= least for k, (t, row, size) in pairs.items()}


def fit(texts: list[str], labels: list[int], toxic_share: float | None = None) -> Network:
    """Train on texts labelled 0 or 1. ``toxic_share``: share of toxic texts where the network is used."""
    net, y, r = Network(), np.array(labels, dtype=np.float32), np.random.default_rng(SEED)
    share = toxic_share if toxic_share is not None else float(y.mean()) if len(y) else 0.5
    if len(set(labels)) < 2:
        net.calibration = (0.0, float(np.log(min(max(share, 1e-3), 1 - 1e-3) / (1 - min(max(share, 1e-3), 1 - 1e-3)))))
        return net
    words = [words_of(t) for t in texts]
    chosen, clean = first_guess(texts, y), np.flatnonzero(y == 0).tolist()
    for i in clean:
        chosen[i] //= STRIDE
    common = common_rows(words)
    for k, rows in common.items():
        net.p[k] *= rows[:, None]
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.p.items()}
    step = 0
    for _ in range(ROUNDS):
        examples = []
        for i in clean:
            found = words[i]
            at = [chosen[i] * STRIDE, *r.integers(0, max(1, len(found) - WINDOW + 1), 3).tolist()]
            examples += [(found[a : a + WINDOW], 0.0) for a in at]
        for i in np.flatnonzero(y == 1).tolist():
            found, at = words[i], chosen[i]
            start = max(0, at - int(r.integers(WINDOW)))
            examples.append((found[start : start + WINDOW], 1.0))
            for _ in range(3 if found else 0):  # the same word among clean ones, so that the word is learnt, not the text
                around = list(examples[int(r.integers(4 * len(clean)))][0]) or [""]
                around[int(r.integers(len(around)))] = found[at]
                examples.append((around, 1.0))
        order = np.concatenate([r.permutation(len(examples)) for _ in range(1 + STEPS // ROUNDS * EXAMPLES // len(examples))])
        for part in np.split(order[: STEPS // ROUNDS * EXAMPLES], STEPS // ROUNDS):
            number, windows = Numbers(), np.zeros((len(part), WINDOW), dtype=np.int64)
            for row, k in enumerate(part.tolist()):
                windows[row, : len(examples[k][0])] = [number[w] for w in examples[k][0]]
            features = inputs_of(list(number))
            g = net.gradient(net.vectors(*features), windows, features, np.array([examples[k][1] for k in part], np.float32))
            step += 1
            for k, (m, v) in moments.items():
                rows, by = g[k] if k in common else (slice(None), g[k])
                if k in common:
                    rows, by = rows[common[k][rows]], by[common[k][rows]]
                m[rows] += 0.1 * (by - m[rows])
                v[rows] += 0.01 * (by * by - v[rows])
                net.p[k][rows] -= RATE * (m[rows] / (1 - 0.9**step)) / (np.sqrt(v[rows] / (1 - 0.99**step)) + 1e-7)
        net.forget()
        worst, each = net.worst_windows(texts)
        chosen = [first if toxic else int(np.argmax(s)) for first, toxic, s in zip(chosen, y, each)]
    # Texts that the network hasn't seen reach higher scores than clean ones of the fit, so the border is nearer to the
    # toxic ones.
    high, low = np.quantile(worst[y == 1], 0.02), np.quantile(worst[y == 0], 0.99)
    net.calibration = (1.0, -float(0.85 * high + 0.15 * low))
    return net


def scores(net: Network, text: str | Column, spark: SparkSession) -> Column:
    """Probability of each text. The network (a few megabytes, whatever the corpus) is sent to each executor once."""
    small_batches(spark)
    state = spark.sparkContext.broadcast(pickle.dumps(net))

    @F.pandas_udf("double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = pickle.loads(state.value)
        for texts in batches:
            yield pd.Series(own.probabilities(texts.tolist()), dtype="float64")

    return of(text)


def trained(docs: DataFrame, labels: DataFrame) -> Network:
    share = labels.where(~held_out()).where("toxic in (0, 1)").agg(F.avg("toxic")).first()[0]
    return fit(*sample(docs, labels, "toxic", FIT_ROWS, FIT_CHARS), share)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document: doc_id, held_out, score, predicted (1 from a score of 0.5)."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    score = scores(trained(docs, labels), "text", spark)
    return docs.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )
