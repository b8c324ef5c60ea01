"""Token ids in Parquet files that allow selective reads.

Documents lie in ascending id order over the files.  Ids are a list column with
delta encoding, metadata columns are dictionary-encoded; small pages with page
indexes and bounded row groups let a reader fetch a few documents, or the
metadata alone, without reading the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vantage.llm.encoding import encoder, vocabulary
from vantage.sources.tables import new_work_dir, read_table

PARQUET = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(128 << 10),
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#tokens.list.element": "false",
}


def write_tokens(docs: DataFrame, path: str, vocabulary_file: str, spaces_matter: bool,
                 end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text and write ``doc_id, part, before, tokens`` under ``path``.

    ``end_id`` closes each document; NULL and empty texts consist of it alone.
    ``part`` numbers the files in id order and ``before`` counts the ids of a
    file before the document.  NULL ids come first; rows with equal ids keep
    the order of their texts.
    """
    ordered = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, before = encoder(vocabulary_file, spaces_matter).encode, 0
        part = TaskContext.get().partitionId()
        for batch in batches:
            for k in range(0, len(batch), 512):
                rows = batch.slice(k, 512)
                ids, sizes = encode(rows.column("text").to_pylist())
                ids = np.insert(ids, np.cumsum(sizes), end_id).astype(np.int32)
                ends = np.append(0, np.cumsum(sizes + 1))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.full(len(rows), part, np.int32)),
                     pa.array(before + ends[:-1]),
                     pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))],
                    ["doc_id", "part", "before", "tokens"])
                before += int(ends[-1])

    kind = ordered.schema["doc_id"].dataType.simpleString()
    ordered.mapInArrow(run, f"doc_id {kind}, part int, before long, tokens array<int>").write.options(
        **PARQUET).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The written documents with ``start``: how many ids lie before them in all files."""
    rows = spark.read.parquet(path)
    totals = rows.groupBy("part").agg(F.max(F.col("before") + F.size("tokens")).alias("total"))
    # One row for each file, of which there are no more than shuffle partitions.
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("part", F.coalesce(F.sum("total").over(order), F.lit(0)).alias("earlier"))
    return rows.join(F.broadcast(totals), "part").select(
        "doc_id", (F.col("earlier") + F.col("before")).alias("start"), "tokens")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of documents with ``tokens``.

    The checksum is the unsigned crc32 of the ids as little-endian 32-bit integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            ids, ends = lists.flatten().to_numpy().astype("<u4"), np.cumsum(
                np.diff(lists.offsets.to_numpy()))
            parts = zip(np.append(0, ends[:-1]), ends) if len(ends) else ()
            sums = [zlib.crc32(ids[a:b]) for a, b in parts]
            sizes = np.diff(ends, prepend=0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), pa.array(sizes, pa.int64()),
                 pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.mapInArrow(run, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of all documents, read the files back and digest them.

    One row per document: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.
    """
    path = new_work_dir(spark, "token-files")
    write_tokens(read_table(spark, data_dir, "documents"), path,
                 vocabulary("word_bpe_49k.json", tokenizer_dir), spaces_matter=False, end_id=1)
    return with_checksums(read_tokens(spark, path))
