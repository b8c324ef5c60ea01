"""Toxicity: a bidirectional gated recurrent network with attention pooling.

Each word enters the network as a hashed word embedding beside the mean of its
hashed character-trigram embeddings, so misspelt and inflected forms of a known
word stay close to it.  The network reads windows of ``WINDOW`` words that
overlap, and a text is as toxic as its worst window.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.llm.encoding import Numbers
from vantage.llm.labels import in_fold, training_rows
from vantage.sources.tables import read_table

# Texts are called toxic from this score on.
TOXIC = 0.3
WINDOW, STEP = 32, 26
WORD_SLOTS, TRIGRAM_SLOTS = 1 << 14, 1 << 13
WORD_DIM, CHAR_DIM, HIDDEN = 8, 16, 8
_WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    """Lower-cased runs of word characters."""
    return _WORD.findall(text.lower()) if text else []


def trigrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character trigrams of all words, and where each word's begin.

    Words are read with a boundary on both sides, so each has at least one.
    """
    codes = np.frombuffer("".join(f"\n{w}\n" for w in words).encode("utf-32-le"), "<u4")
    codes = codes.astype(np.uint64)
    mixed = (codes[:-2] * np.uint64(961) + codes[1:-1] * np.uint64(31) + codes[2:]) * np.uint64(
        0x9E3779B97F4A7C15)
    slots = (mixed >> np.uint64(64 - 13)).astype(np.int64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    starts = np.cumsum(lengths) - lengths
    own = np.ones(len(codes), bool)
    own[starts + lengths - 1] = own[starts + lengths - 2] = False
    return slots[own[:len(slots)]], starts - 2 * np.arange(len(words))


def windows_of(n: int) -> np.ndarray:
    """Start positions of the overlapping windows that cover ``n`` words."""
    return np.arange(0, max(1, n - WINDOW + STEP), STEP)


@dataclass
class GatedReader:
    """Parameters of the network, by name; each is one numpy array."""

    p: dict[str, np.ndarray]

    @classmethod
    def new(cls, seed: int = 3) -> GatedReader:
        r = np.random.default_rng(seed)
        d, h = WORD_DIM + CHAR_DIM, HIDDEN

        def draw(*shape, scale):
            return (r.standard_normal(shape) * scale).astype(np.float32)

        return cls({
            "word": draw(WORD_SLOTS + 1, WORD_DIM, scale=0.05),
            "char": draw(TRIGRAM_SLOTS, CHAR_DIM, scale=0.3),
            "in": draw(d, 6 * h, scale=0.3), "in_bias": np.zeros(6 * h, np.float32),
            "back": draw(2, h, 3 * h, scale=0.3),
            "look": draw(2 * h, scale=0.3), "out": draw(2 * h, scale=0.3),
            "bias": np.zeros(1, np.float32),
        })

    def inputs(self, words: list[str]):
        """Network input of each word, with what its gradient needs."""
        slots, starts = trigrams(words)
        counts = np.diff(np.append(starts, len(slots))).astype(np.float32)
        chars = np.add.reduceat(self.p["char"][slots], starts, axis=0) / counts[:, None]
        ids = np.fromiter((xxhash.xxh32_intdigest(w) % WORD_SLOTS for w in words),
                          np.int64, len(words))
        return np.hstack([self.p["word"][ids], chars]), (ids, slots, starts, counts)

    def gates(self, x: np.ndarray) -> np.ndarray:
        """Input half of all gates; the recurrent half is added step by step."""
        return x @ self.p["in"] + self.p["in_bias"]

    def read(self, gates: np.ndarray, real: np.ndarray, keep: bool = False):
        """Logit of each window from its words' gates (WINDOW x windows x 6 HIDDEN).

        ``real`` marks words against padding, which is neither read nor pooled.
        """
        steps, rows, h = len(gates), gates.shape[1], HIDDEN
        states = np.zeros((2, steps, rows, h), np.float32)
        trace = []
        for way in (0, 1):
            s, back = np.zeros((rows, h), np.float32), self.p["back"][way]
            for t in range(steps) if way == 0 else reversed(range(steps)):
                g, r = gates[t, :, 3 * h * way:3 * h * (way + 1)], s @ back
                both = g[:, :2 * h] + r[:, :2 * h]
                both *= 0.5
                np.tanh(both, out=both)
                both *= 0.5
                both += 0.5
                reset, hold = both[:, :h], both[:, h:]
                new = np.tanh(g[:, 2 * h:] + reset * r[:, 2 * h:])
                move = (1 - hold) * real[t, :, None]
                if keep:
                    trace.append((way, t, s, reset, hold, new, r[:, 2 * h:], move))
                s = s + move * (new - s)
                states[way, t] = s
        look = states[0] @ self.p["look"][:h] + states[1] @ self.p["look"][h:]
        look = np.where(real > 0, look, -1e9)
        share = np.exp(np.maximum(look - look.max(0), -30)) * (real > 0)
        share /= np.maximum(share.sum(0), 1e-9)
        pooled = np.hstack([(share[..., None] * states[way]).sum(0) for way in (0, 1)])
        logit = pooled @ self.p["out"] + self.p["bias"]
        return (logit, states, share, pooled, trace) if keep else logit

    def gradients(self, words: list[str], index: np.ndarray, real: np.ndarray,
                  label: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the weighted logistic loss over a batch of windows."""
        h, p = HIDDEN, self.p
        x, (ids, slots, starts, counts) = self.inputs(words)
        gates = self.gates(x)[index]
        logit, states, share, pooled, trace = self.read(gates, real, keep=True)
        d = ((sigmoid(logit) - label) * weight / weight.sum()).astype(np.float32)
        g = {"bias": np.array([d.sum()]), "out": pooled.T @ d}
        d_pool = (d[:, None] * p["out"]).reshape(-1, 2, h)
        towards = np.einsum("nwh,wtnh->tn", d_pool, states)
        d_look = share * (towards - (share * towards).sum(0))
        g["look"] = np.einsum("tn,wtnh->wh", d_look, states).ravel()
        d_gates, g["back"] = np.zeros_like(gates), np.zeros_like(p["back"])
        carry = [np.zeros((index.shape[1], h), np.float32) for _ in (0, 1)]
        for way, t, s, reset, hold, new, inner, move in reversed(trace):
            ds = (carry[way] + share[t, :, None] * d_pool[:, way]
                  + d_look[t, :, None] * p["look"][h * way:h * (way + 1)])
            d_new = ds * move * (1 - new * new)
            d_hold = -ds * (new - s) * real[t, :, None] * hold * (1 - hold)
            d_reset = d_new * inner * reset * (1 - reset)
            past = np.hstack([d_reset, d_hold, d_new * reset])
            d_gates[t, :, 3 * h * way:3 * h * (way + 1)] = np.hstack([d_reset, d_hold, d_new])
            g["back"][way] += s.T @ past
            carry[way] = ds * (1 - move) + past @ p["back"][way].T
        flat = summed(d_gates.reshape(-1, 6 * h), index.ravel(), len(words))
        g["in"], g["in_bias"] = x.T @ flat, flat.sum(0)
        dx = flat @ p["in"].T
        g["word"] = summed(dx[:, :WORD_DIM], ids, len(p["word"]))
        owner = np.repeat(np.arange(len(words)), counts.astype(int))
        g["char"] = summed((dx[:, WORD_DIM:] / counts[:, None])[owner], slots, len(p["char"]))
        return g


def summed(rows: np.ndarray, slots: np.ndarray, n: int) -> np.ndarray:
    """An array of ``n`` rows, each the sum of the ``rows`` that go to its slot."""
    order = np.argsort(slots, kind="stable")
    ordered = slots[order]
    first = np.flatnonzero(np.diff(ordered, prepend=-1))
    out = np.zeros((n, rows.shape[1]), rows.dtype)
    out[ordered[first]] = np.add.reduceat(rows[order], first, axis=0)
    return out


def sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


def telling_words(texts: list[list[str]], labels: np.ndarray) -> dict[str, float]:
    """How much more often a word's start occurs in positive than in other texts.

    Used only to guess, before there is a network, which window of a positive
    text made it positive.  Only starts met in several positive texts
    count, since in a small sample most words occur once.
    """
    seen = {0: Counter(), 1: Counter()}
    for words, label in zip(texts, labels):
        seen[int(label)].update({w[:5] for w in words})
    n = [max(1, int((labels == k).sum())) for k in (0, 1)]
    return {w: float(np.log((c + 0.1) / n[1] / ((seen[0][w] + 0.5) / n[0])))
            for w, c in seen[1].items() if c > 2}


def hint_sums(words: list[str], starts: np.ndarray, hints: dict[str, float]) -> np.ndarray:
    """The two highest hints of each window, added up."""
    value = np.full(starts[-1] + WINDOW, -np.inf)
    value[:len(words)] = [hints.get(w[:5], 0.0) for w in words]
    top = np.partition(value[starts[:, None] + np.arange(WINDOW)], -2, axis=1)[:, -2:]
    return np.where(np.isfinite(top), top, 0.0).sum(1)


def fit(texts: list[str], labels: np.ndarray, rounds: int = 4, epochs: int = 3,
        batch: int = 256) -> GatedReader:
    """Train on whole texts of which only the worst window explains the label.

    Each round takes from every positive text its most suspicious window, and
    from every other text its most suspicious ones and one at random; the first
    round judges by telling word starts, later ones by the network so far.
    With one class only, the network stays constant at that class.
    """
    net, once = GatedReader.new(), {}
    # Texts share the strings of their words, which takes a small part of the memory.
    split = [[once.setdefault(w, w) for w in words_of(t)] for t in texts]
    positive = (labels.sum() + 0.5) / (len(labels) + 1.0)
    net.p["bias"][0] = np.log(positive / (1 - positive))
    if len(set(labels.tolist())) < 2:
        net.p["out"][:] = 0
        return net
    # Few windows are toxic, and one without words never is.
    net.p["bias"][0] = -3
    rng, hints = np.random.default_rng(5), telling_words(split, labels)
    spare = max(1, 4000 // len(split))
    starts = [windows_of(len(words)) for words in split]
    hinted = [hint_sums(words, at, hints) for words, at in zip(split, starts)]
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.p.items()}
    scale, steps = {"word": 0.0, "char": 0.0}, 0
    for turn in range(rounds):
        picked, marks = [], []
        found, table = None, GateTable(net)
        if turn:
            found = [w for k in range(0, len(split), 256) for w in window_scores(net, split[k:k + 256], table)]
        for i, words in enumerate(split):
            if not words:
                continue
            suspicion = hinted[i] if found is None else found[i] + hinted[i] * labels[i]
            order = np.argsort(-suspicion, kind="stable")
            if labels[i]:
                take = order[:4][suspicion[order[:4]] >= 0.7 * suspicion[order[0]]]
                take = take if len(take) else order[:1]
            else:
                take = np.append(order[:1], rng.permutation(order[1:])[:spare])
            picked += [words[starts[i][k]:starts[i][k] + WINDOW] for k in take]
            marks += [labels[i]] * len(take)
        marks = np.array(marks, np.float32)
        weight = np.where(marks == 1, min(3.0, (marks == 0).sum() / marks.sum() / 2), 1.0)
        for _ in range(epochs):
            for part in np.array_split(rng.permutation(len(picked)), max(1, len(picked) // batch)):
                index, real, vocabulary = number([picked[k] for k in part])
                steps += 1
                step = net.gradients(vocabulary, index, real, marks[part], weight[part])
                for k, g in step.items():
                    if k in ("word", "char"):
                        # One scale for a whole embedding table: words met once must
                        # not move as far as those that recur, or they are memorised.
                        scale[k] = max(0.99 * scale[k], float(np.abs(g).max()), 1e-12)
                        net.p[k] -= (0.05 / scale[k] * g).astype(np.float32)
                        continue
                    m, v = moments[k]
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    rate = 0.01 * np.sqrt(1 - 0.99 ** steps) / (1 - 0.9 ** steps)
                    net.p[k] -= (rate * m / (np.sqrt(v) + 1e-7)).astype(np.float32)
    return net


def number(windows: list[list[str]]) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Windows as columns of word numbers, a mask of real words, and the vocabulary."""
    codes: dict[str, int] = {}
    index = np.zeros((WINDOW, len(windows)), np.int64)
    real = np.zeros((WINDOW, len(windows)), np.float32)
    for i, words in enumerate(windows):
        index[:len(words), i] = [codes.setdefault(w, len(codes)) for w in words]
        real[:len(words), i] = 1
    return index, real, list(codes)


class GateTable:
    """Input gates of the words met so far; each distinct word is embedded once."""

    def __init__(self, net: GatedReader, most: int = 200_000):
        self.net, self.most = net, most
        self.clear()

    def clear(self) -> None:
        self.codes = Numbers()
        self.rows = np.zeros((1024, 6 * HIDDEN), np.float32)

    def __call__(self, texts: list[list[str]]) -> np.ndarray:
        """Word numbers of all texts, end to end; may renumber earlier words."""
        if len(self.codes) > self.most:
            self.clear()
        codes, known = self.codes, len(self.codes)
        flat = np.fromiter(map(codes.__getitem__, chain.from_iterable(texts)), np.int64)
        fresh = list(islice(codes, known, None))
        if len(codes) > len(self.rows):
            self.rows = np.vstack([self.rows, np.zeros((len(codes), 6 * HIDDEN), np.float32)])
        for k in range(0, len(fresh), 20_000):
            part = fresh[k:k + 20_000]
            self.rows[known + k:known + k + len(part)] = self.net.gates(self.net.inputs(part)[0])
        return flat


def window_scores(net: GatedReader, texts: list[list[str]],
                  table: GateTable | None = None, rows: int = 2048) -> list[np.ndarray]:
    """Logit of every window of every text; one padding-only window for an empty text."""
    table = table or GateTable(net)
    flat = np.append(table(texts), 0)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    first = np.cumsum(sizes) - sizes
    starts = [windows_of(n) for n in sizes]
    counts = np.fromiter(map(len, starts), np.int64, len(starts))
    begin = np.concatenate(starts) if len(starts) else np.zeros(0, np.int64)
    left = np.repeat(sizes, counts) - begin
    begin = begin + np.repeat(first, counts)
    logits, reach = np.zeros(len(begin), np.float32), np.arange(WINDOW)
    for k in range(0, len(begin), rows):
        at = begin[k:k + rows] + reach[:, None]
        real = reach[:, None] < left[k:k + rows]
        logits[k:k + rows] = net.read(
            table.rows[flat[np.where(real, at, len(flat) - 1)]], real.astype(np.float32))
    return np.split(logits, np.cumsum(counts)[:-1]) if len(counts) else []


def score_texts(docs: DataFrame, net: GatedReader, text_col: str = "text",
                keep_text: bool = False) -> DataFrame:
    """``docs`` plus ``score``: the chance that the worst window of the text is toxic.

    Every window of every whole text is read.  NULL and empty texts get the
    score of a window without words.  An existing column ``score`` is replaced.
    """
    rest = [c for c in docs.columns if c != "score" and (keep_text or c != text_col)]

    # The other columns pass through as Arrow data, and only a few texts at a time become
    # Python strings, so a task's memory does not depend on the size of the rows.
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = GateTable(net)
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                part = batch.slice(k, 256)
                texts = [words_of(t) for t in part.column(text_col).to_pylist()]
                scores = [float(sigmoid(w.max())) for w in window_scores(net, texts, table)]
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(c) for c in rest], pa.array(scores, pa.float64())], [*rest, "score"])

    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in rest)
    return docs.mapInArrow(run, f"{schema}, score double")


def trained_network(spark: SparkSession, data_dir: str, max_rows: int = 8000) -> GatedReader:
    """A network fitted on at most ``max_rows`` texts marked in ``labels.toxic``.

    Documents whose id's crc32 leaves the remainder 2 by 4 never train.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    sample = training_rows(docs, read_table(spark, data_dir, "labels"), "toxic",
                           in_fold(F.col("_id"), 4, 2), max_rows)
    return fit(sample["text"].tolist(), sample["label"].to_numpy(float))


def toxicity_scores(spark: SparkSession, data_dir: str, max_rows: int = 8000) -> DataFrame:
    """Score every document for toxicity with a network fitted on ``labels.toxic``.

    One row per document: ``doc_id``, ``held_out`` (never trains), ``score`` in
    0..1, ``predicted`` (1 from ``TOXIC``).  Repeated documents give repeated rows.
    """
    net = trained_network(spark, data_dir, max_rows)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return (
        score_texts(docs, net)
        .withColumn("held_out", in_fold(F.col("doc_id"), 4, 2))
        .withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))
        .select("doc_id", "held_out", "score", "predicted")
    )
