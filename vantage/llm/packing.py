"""Packing documents into fixed-length training sequences by minimum bin slack.

A document longer than a sequence fills whole sequences by itself; what remains
of it shares one with other remainders.  For each such sequence a subset-sum
table, kept as bits of one integer, shows which totals the waiting lengths can
reach, and the multiset that comes closest to the capacity is read back from it.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.llm.encoding import encoder, vocabulary
from vantage.sources.tables import read_table

WAITING = 4096


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length to take so that their sum comes closest below ``room``.

    Bit s of ``reach`` tells whether the sum s can be made.  Lengths are added
    longest first until ``room`` itself is reachable, so short ones are saved
    for later sequences.
    """
    mask, reach, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted(counts, reverse=True):
        if length > room:
            continue
        steps.append((length, reach))
        for _ in range(min(counts[length], room // length)):
            wider = reach | (reach << length) & mask
            if wider == reach:
                break
            reach = wider
        if reach >> room:
            break
    total, taken = reach.bit_length() - 1, {}
    for length, before in reversed(steps):
        n = 0
        while not before >> total & 1:
            total, n = total - length, n + 1
        if n:
            taken[length] = n
    return taken


def sequences(lengths: Iterator[int] | list[int], capacity: int, last: bool) -> tuple[list, list]:
    """Group remainders into sequences; returns (sequences, those left waiting).

    A sequence is a list of (item, start, length).  Before the ``last`` call
    only full sequences are made.  Then everything is placed: where no multiset
    fills a sequence, the longest waiting item is cut to fit, so that at most
    one sequence stays open.
    """
    stock = defaultdict(list)
    for item, n in enumerate(lengths):
        stock[n].append((item, 0))
    counts, made = Counter({n: len(v) for n, v in stock.items()}), []

    def take(n: int) -> tuple[int, int, int]:
        counts[n] -= 1
        if not counts[n]:
            del counts[n]
        return (*stock[n].pop(), n)

    while counts:
        first = max(counts)
        pieces = [take(first)]
        for n, times in fullest(counts, capacity - first).items():
            pieces += [take(n) for _ in range(times)]
        gap = capacity - sum(p[2] for p in pieces)
        if gap and not last:
            for item, start, n in pieces:
                stock[n].append((item, start))
                counts[n] += 1
            break
        if gap and counts:
            item, start, n = take(max(counts))
            pieces.append((item, start, gap))
            stock[n - gap].append((item, start + gap))
            counts[n - gap] += 1
        made.append(pieces)
    return made, [item for n in counts for item, _ in stock[n]]


def pack(docs: DataFrame, vocabulary_file: str, end_id: int, capacity: int = 1024,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode all texts and place every id in exactly one piece of one sequence.

    Returns a row per piece: ``doc_id``, ``start`` (ids of the document before
    it), ``length``, ``ids`` (binary, little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset``.  NULL and empty texts are the end id alone.
    Each task packs its own rows, so nothing is shuffled and at most one
    sequence per task is not full; sequence ids hold the task's number in their
    upper bits.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(vocabulary_file, True, room=200_000_000).encode
        base, made = TaskContext.get().partitionId() << 33, 0
        waiting: list[tuple] = []

        def flush(last: bool) -> list[tuple]:
            nonlocal made, waiting
            full, left = sequences([len(w[2]) for w in waiting], capacity, last)
            rows = []
            for pieces in full:
                offset = 0
                for item, start, n in pieces:
                    doc, skipped, ids, total = waiting[item]
                    rows.append((doc, skipped + start, n, ids[start:start + n].tobytes(), total,
                                 base + made, offset))
                    offset += n
                made += 1
            waiting = [waiting[i] for i in sorted(left)]
            return rows

        for batch in batches:
            for k in range(0, len(batch), 512):
                part, rows = batch.iloc[k:k + 512], []
                ids, sizes = encode(part["text"].tolist())
                ids = np.insert(ids, np.cumsum(sizes), end_id).astype("<u4")
                ends = np.cumsum(sizes + 1)
                for doc, own in zip(part["doc_id"], np.split(ids, ends[:-1])):
                    whole = len(own) - len(own) % capacity
                    for start in range(0, whole, capacity):
                        rows.append((doc, start, capacity, own[start:start + capacity].tobytes(),
                                     len(own), base + made, 0))
                        made += 1
                    if whole < len(own):
                        waiting.append((doc, whole, own[whole:].copy(), len(own)))
                if len(waiting) >= WAITING:
                    rows += flush(last=False)
                yield frame(rows)
        yield frame(flush(last=True))

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def frame(rows: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens",
                                          "sequence_id", "offset"])
        return out.astype({"doc_id": "Int64"}) if kind in ("bigint", "int") else out

    return rows.mapInPandas(run, f"doc_id {kind}, start long, length long, ids binary, "
                                 "doc_tokens long, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, data_dir: str,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 1024 ids, each document closed by id 0.

    One row per piece, with ``ids_crc32`` in place of the ids.
    """
    pieces = pack(read_table(spark, data_dir, "documents"),
                  vocabulary("byte_bpe_50k.json", tokenizer_dir), end_id=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
