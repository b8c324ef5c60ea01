"""Text likelihood by context-tree weighting over bytes.

A text is a sequence of words, each closed by a space, and one end.  Each byte is
taken apart into eight binary decisions, and each decision is predicted from the
bytes before it in its word, the space before that, and the last accented or foreign
letter of the text so far, which tells much about its language: by the counts after
the last byte, the last two, and so on.  Every such context has a Krichevsky-Trofimov
estimate.  Context-tree weighting mixes them, giving each depth the weight with
which it explained the training words.

A word's probability depends on that letter and the word alone, so each distinct
pair is scored once.  Contexts are dealt over tasks by their last two bytes; the counts of one
group are bounded by the alphabet, not by the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vantage.llm.labels import in_fold
from vantage.sources.tables import persisted, read_table

# The last six bytes are contexts of depth 1 to 6; the seventh adds a seven-bit mark of all
# earlier bytes of the word.
DEPTH = 7
# The end of a text: no word holds this byte, since it is white space.
END = b"\n"
# Contexts are dealt over so many groups by their last two bytes.
GROUPS = 256
# So many words next to each other in order, which share most of their beginnings, are scored together.
BLOCK = 1 << 14
# So many of the most frequent words are known to every task; the rest are joined.
FREQUENT = 200_000


def tokens_of(text: str | None) -> list[bytes]:
    """Words with A-Z lower-cased, parted at ASCII white space, and the end.

    Each follows a space and, before that, a byte of the last letter beyond ASCII in
    the words before (zero if there is none).
    """
    words = [*(text or "").encode("utf-8", "replace").lower().split(), END]
    if not text or text.isascii():
        return [b"\0 " + w for w in words]
    out, before = [], b"\0 "
    for word in words:
        out.append(before + word)
        if not word.isascii():
            letter = next(c for c in reversed(word.decode("utf-8")) if c > "\x7f").encode()
            # Latin letters are told apart, others only by their script.
            before = (letter[1:2] if letter[0] == 0xC3 else letter[:1]) + b" "
    return out


def word_counts(docs: DataFrame, held: int = 400_000) -> DataFrame:
    """Every distinct token (``word``) of ``docs`` (``text``, ``train``) with its count ``c`` in training texts."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: Counter = Counter()
        other: set = set()

        def flush() -> pd.DataFrame:
            unseen = [w for w in other if w not in known]
            out = pd.DataFrame({"word": [*known, *unseen], "c": [*known.values(), *[0] * len(unseen)]})
            known.clear()
            other.clear()
            return out

        for batch in batches:
            for text, train in zip(batch["text"], batch["train"]):
                (known if train else other).update(tokens_of(text))
                if len(known) + len(other) > held:
                    yield flush()
        yield flush()

    return docs.select("text", "train").mapInPandas(run, "word binary, c long").groupBy("word").agg(
        F.sum("c").alias("c"))


# ------------------------------------------------------------------ contexts


def of_depth(key: np.ndarray, depth: int) -> np.ndarray:
    """The context of a key: its last ``depth`` bytes, or all before the byte itself."""
    return key >> 8 if depth == DEPTH else key >> 15 + 8 * (DEPTH - 1 - depth)


def contexts(tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """One number for each byte of each word and its closing space, and how many each word has.

    The number holds the six bytes before it, the last one uppermost, a mark of those
    before them, and the byte itself.  Before the token it holds zeros.
    """
    flat = np.frombuffer(b" ".join(tokens) + b" ", np.uint8).astype(np.int64)
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1
    starts = np.repeat(np.cumsum(sizes) - sizes, sizes)
    at, recent = np.arange(len(flat)), DEPTH - 1
    place, padded, key = at - starts, np.append(np.zeros(recent, np.int64), flat), flat.copy()
    for back in range(1, recent + 1):
        before = padded[recent - back:recent - back + len(flat)]
        key |= np.where(place >= back, before, 0) << 15 + 8 * (recent - back)
    # Earlier bytes are added up, each times a number that depends on its place.
    sums = np.append(0, np.cumsum(flat * ((place + 1) * 0x9E3779B1 & 0xFFFFFF)))
    earlier = sums[np.maximum(at - recent, starts)] - sums[starts]
    key |= np.where(place > recent, earlier * 0x9E3779B97F4A7C1 >> 40 & 127, 0) << 8
    return key[place > 1], sizes - 2


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive numbers."""
    shift = np.log(x * (x + 1) * (x + 2)) + np.log((x + 3) * (x + 4) * (x + 5))
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y ** 3) + 1 / (1260 * y ** 5) - shift


def estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to all decisions counted."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - 1.1447298858494002


class Level:
    """All contexts of one depth: counts of each decision, and where each key finds its own."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, depth: int):
        rows, own = np.unique(of_depth(keys, depth) << 8 | keys & 255, return_inverse=True)
        counts = np.bincount(own, counts, len(rows))
        self.nodes, self.at, self.zeros, self.ones = [], [], [], []
        for bit in range(8):
            # A decision is known by its context and the byte's upper bits, led by a one.
            node = (rows >> 8) << 8 | 1 << bit | (rows & 255) >> 8 - bit
            new = np.diff(node, prepend=-1) != 0
            first, one = np.flatnonzero(new), rows >> 7 - bit & 1
            self.nodes.append(node[first])
            self.at.append((np.cumsum(new) - 1)[own])
            self.ones.append(np.add.reduceat(counts * one, first))
            self.zeros.append(np.add.reduceat(counts * (1 - one), first))


def weigh(level: Level, bit: int, below: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A depth's weighted log probability, the weight of its own estimate, and that estimate for a one."""
    zeros, ones = level.zeros[bit], level.ones[bit]
    own = estimate(zeros, ones)
    share = np.ones(len(own)) if below is None else 1 / (1 + np.exp(np.clip(below - own, -700, 700)))
    total = own if below is None else np.logaddexp(own, below) - np.log(2)
    return total, share, (ones + 0.5) / (zeros + ones + 1)


def mixed(keys: np.ndarray, counts: np.ndarray, top: int) -> tuple[np.ndarray, list, list]:
    """Mix the depths from ``DEPTH`` up to ``top`` for the counts of whole contexts of depth ``top``.

    Returns the probability of each key's eight decisions, and for each bit the
    nodes of depth ``top`` and their weighted log probabilities.
    """
    chance, below = np.ones((8, len(keys))), [None] * 8
    bits = [keys >> 7 - bit & 1 for bit in range(8)]
    deeper = None
    for depth in range(DEPTH, top - 1, -1):
        level = Level(keys, counts, depth)
        for bit in range(8):
            if deeper is not None:
                node = deeper.nodes[bit]
                shorter = node >> 8 + (7 if depth == DEPTH - 1 else 8)
                parent = np.searchsorted(level.nodes[bit], shorter << 8 | node & 255)
                below[bit] = np.bincount(parent, below[bit], len(level.nodes[bit]))
            below[bit], share, one = weigh(level, bit, below[bit])
            at = level.at[bit]
            guess = np.where(bits[bit] == 1, one[at], 1 - one[at])
            chance[bit] = share[at] * guess + (1 - share[at]) * chance[bit]
        deeper = level
    return chance, deeper.nodes, below


def context_scores(words: DataFrame) -> DataFrame:
    """``key`` and ``logp`` (natural) for every context and byte that occurs in ``words``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, sizes = contexts(batch["word"].tolist())
            keys, own = np.unique(keys, return_inverse=True)
            yield pd.DataFrame({"key": keys, "c": np.bincount(own, np.repeat(batch["c"].to_numpy(float), sizes))})

    def group(rows: pd.DataFrame) -> pd.DataFrame:
        keys, counts = rows["key"].to_numpy(), rows["c"].to_numpy()
        _, nodes, totals = mixed(keys, counts, 2)
        level = Level(keys, counts, 2)
        node, own = np.unique((np.concatenate(nodes) >> 16) << 8 | np.concatenate(nodes) & 255, return_inverse=True)
        upper = [np.bincount(own, np.concatenate(part)) for part in (level.zeros, level.ones, totals)]
        return pd.DataFrame({"keys": [keys.tobytes()], "counts": [counts.tobytes()],
                             "upper": [np.stack([node, *upper]).tobytes()]})

    counted = words.mapInPandas(count, "key long, c double").groupBy("key").agg(F.sum("c").alias("c"))
    groups = persisted(counted.groupBy(
        F.pmod(F.hash(F.shiftright("key", 15 + 8 * (DEPTH - 3))), F.lit(GROUPS)).alias("group")).applyInPandas(
        group, "keys binary, counts binary, upper binary"), "contexts")
    # What the upper depths need: at most 255 nodes for each byte from each group.
    upper = [np.frombuffer(r.upper).reshape(4, -1) for r in groups.select("upper").collect()]
    if not upper:
        return groups.selectExpr("0L AS key", "0D AS logp")
    roots = upper_depths(np.concatenate(upper, axis=1))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for packed, weights in zip(batch["keys"], batch["counts"]):
                keys, logp = np.frombuffer(packed, np.int64), 0.0
                chance = mixed(keys, np.frombuffer(weights), 2)[0]
                for bit in range(8):
                    one, p = keys >> 7 - bit & 1, chance[bit]
                    for depth in (1, 0):
                        context = of_depth(keys, 1) if depth else 0
                        share, guess = roots[depth][:, context << 8 | 1 << bit | (keys & 255) >> 8 - bit]
                        p = share * np.where(one == 1, guess, 1 - guess) + (1 - share) * p
                    logp = logp + np.log(p)
                yield pd.DataFrame({"key": keys, "logp": logp})

    return groups.select("keys", "counts").mapInPandas(score, "key long, logp double")


def upper_depths(nodes: np.ndarray) -> dict[int, np.ndarray]:
    """Weights and estimates of the depths 1 and 0, by node number.

    ``nodes`` has for nodes of depth 1 what each group adds to their counts of zeros and
    ones and to the log probability of the contexts below.
    """
    out, (node, zeros, ones, below) = {}, nodes
    node = node.astype(np.int64)
    for depth, size in ((1, 1 << 16), (0, 1 << 8)):
        zeros, ones, below = (np.bincount(node, v, size) for v in (zeros, ones, below))
        own = estimate(zeros, ones)
        share = 1 / (1 + np.exp(np.clip(below - own, -700, 700)))
        out[depth] = np.stack([share, (ones + 0.5) / (zeros + ones + 1)])
        below, node = np.logaddexp(own, below) - np.log(2), np.arange(size) & 255
    return out


def word_scores(words: DataFrame) -> DataFrame:
    """``words`` (``word`` as ``tokens_of`` has it, ``c``) with ``logp``, the log10 probability of each."""
    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, rows in batch.groupby("block"):
                yield pd.DataFrame({"key": np.unique(contexts(rows["word"].tolist())[0])}).assign(block=block)

    def add(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        keys, sizes = contexts(rows["word"].tolist())
        known = known.sort_values("key")
        logp = known["logp"].to_numpy()[np.searchsorted(known["key"].to_numpy(), keys)]
        return rows[["word", "c"]].assign(logp=np.add.reduceat(logp, np.cumsum(sizes) - sizes) / np.log(10))

    ordered = persisted(words.repartitionByRange("word").sortWithinPartitions("word").withColumn(
        "block", F.floor(F.monotonically_increasing_id() / BLOCK)), "ordered-words")
    keys = ordered.select("block", "word").mapInPandas(spell, "key long, block long")
    known = keys.join(context_scores(ordered), "key")
    return ordered.groupBy("block").cogroup(known.groupBy("block")).applyInPandas(
        add, "word binary, c long, logp double")


def with_totals(words: DataFrame) -> DataFrame:
    """``words`` with ``c`` added up over the letters that stand before the same word."""
    same = Window.partitionBy(F.expr("substring(word, 3)"))
    return words.select("word", F.sum("c").over(same).alias("c"), "logp",
                        (F.col("word") == F.min("word").over(same)).alias("first"))


# --------------------------------------------------------------------- texts


def score_texts(docs: DataFrame, train, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text with a model of the texts for which ``train`` is true.

    One row per row of ``docs``: the id, ``held_out``, ``n_tokens`` (words and the end),
    ``n_known`` (tokens that occur in training texts), ``train_tokens``, ``base_score``
    (log10 probability under word frequencies, each count raised by one) and ``score``
    (log10 probability under the context tree).  NULL texts count as empty, which is
    the end alone.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"),
                       F.coalesce(train, F.lit(False)).alias("train"))
    words = persisted(with_totals(word_scores(persisted(word_counts(rows), "words"))), "word-scores")
    total = words.where("first").agg(F.sum("c").alias("n"), F.count_if(F.col("c") > 0).alias("kinds")).first()
    n, kinds = total.n or 0, total.kinds
    frequent = words.orderBy(F.desc("c"), "word").limit(FREQUENT).toPandas()
    numbers = docs.sparkSession.sparkContext.broadcast(
        ({w: i for i, w in enumerate(map(bytes, frequent["word"]))},
         frequent["c"].to_numpy(np.int64), frequent["logp"].to_numpy()))
    floor = np.log10(n + kinds + 1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, counts, logp = numbers.value
        base = np.log10(counts + 1) - floor
        for batch in batches:
            out = []
            for text in batch["text"]:
                tokens = tokens_of(text)
                at = np.fromiter((number.get(t, -1) for t in tokens), np.int64, len(tokens))
                known = at[at >= 0]
                out.append((len(tokens), int((counts[known] > 0).sum()), base[known].sum(), logp[known].sum(),
                            [tokens[i] for i in np.flatnonzero(at < 0)]))
            yield batch[["id", "train"]].reset_index(drop=True).join(pd.DataFrame(
                out, columns=["n_tokens", "n_known", "base_score", "score", "rare"]))

    kind = rows.schema["id"].dataType.simpleString()
    sums = "n_known long, base_score double, score double"
    texts = persisted(rows.mapInPandas(
        run, f"id {kind}, train boolean, n_tokens long, {sums}, rare array<binary>")
        .withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = (
        texts.select("row", F.explode("rare").alias("word")).join(words, "word").groupBy("row").agg(
            F.count_if(F.col("c") > 0).alias("more_known"), F.sum(F.log10(F.col("c") + 1) - float(floor)).alias("more_base"),
            F.sum("logp").alias("more_score"))
    )

    def plus(part: str, more: str):
        return (F.col(part) + F.coalesce(more, F.lit(0))).alias(part)

    return texts.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(id_col), (~F.col("train")).alias("held_out"), "n_tokens",
        plus("n_known", "more_known"), F.lit(n).cast("long").alias("train_tokens"),
        plus("base_score", "more_base"), plus("score", "more_score"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probabilities of all ``documents``; one in seven never trains the model."""
    docs = read_table(spark, data_dir, "documents")
    return score_texts(docs, ~in_fold(F.col("doc_id"), 7, 2))
