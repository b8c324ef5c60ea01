"""Corpus preparation: from raw documents to packed training sequences.

``STAGES`` run in order, each on what the one before it kept.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.llm.encoding import vocabulary
from vantage.llm.lines import remove_repeated_chunks
from vantage.llm.mixing import choose_copies, sized
from vantage.llm.packing import pack
from vantage.llm.similar import similar_groups
from vantage.llm.toxicity import TOXIC, score_texts, trained_network
from vantage.sources.tables import persisted, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which some window is called toxic."""
    # Beside the row, so that the text travels once and a column named score is kept.
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row")
    scored = score_texts(docs.select(row, "text"), trained_network(spark, data_dir), keep_text=True)
    return scored.where(F.col("score") < TOXIC).select(
        *["text" if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out passages that stand in an earlier document.

    Documents of which nothing remains are copies of kept text and are dropped;
    those that had no text before stay.
    """
    cut = remove_repeated_chunks(docs)
    left = cut.where((F.col("removed_chunks") == 0) | (F.trim("text") != ""))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.when(F.col("removed_chunks") > 0, F.length("text").cast(
            docs.schema["n_chars"].dataType)).otherwise(F.col("row.n_chars")))
    return left.select(row.alias("row")).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones."""
    groups = similar_groups(docs)
    extra = groups.where("doc_id <> class_id").select("doc_id").distinct()
    kept = docs.join(extra, "doc_id", "left_anti")
    # An id that is repeated with similar texts is one document.
    repeated = persisted(groups.where("doc_id = class_id AND links > 0").groupBy("doc_id").count()
                         .where("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept.select(docs.columns)
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words."""
    chosen = choose_copies(sized(docs)).where("copies > 0").groupBy("doc_id", "source").agg(
        F.max("copies").alias("copies"))
    rows = docs.alias("d").join(
        chosen.alias("c"), F.expr("d.doc_id <=> c.doc_id AND d.source <=> c.source"))
    return rows.select(F.struct("d.*").alias("row"), F.explode(F.sequence(
        F.lit(1), F.col("copies").cast("int")))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the documents and pack them into sequences of 1024 ids."""
    return pack(docs, vocabulary("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("mixing sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to shared storage and read back."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = persisted(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
