"""Structured Streaming jobs: word counts, partial-count merges, hourly label
counts, file ingest and scoring with a stored model.

Every job reads files arriving in a folder (``readStream``), keeps its
progress in a checkpoint folder, and writes each micro-batch into its own
output folder ``batch=<id>`` with overwrite.  A batch replayed after a
restart rewrites exactly its own folder, so no output is lost or doubled.
Running totals live in Spark's state store (``outputMode('update')``): each
batch emits the keys it changed with their new totals, and the current
result is the row from the latest batch for every key.

Jobs run with ``trigger(availableNow=True)``: they process what has arrived
and stop; running them again later resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vantage.functions.labels import binary_label
from vantage.operators.profile import valid_row
from vantage.operators.text import normalized_tokens
from vantage.schemas import CONNECTION_COLUMNS, NUMERIC_FEATURES, connection_schema
from vantage.sources.counts import malformed_count_lines, parse_count
from vantage.sources.tables import folder_names


def _batch_writer(out_dir: str) -> Callable[[DataFrame, int], None]:
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    return write


def _run(writer, checkpoint: str, name: str):
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).queryName(name).start()
    q.awaitTermination()
    return q


def _has_output(spark: SparkSession, out_dir: str) -> bool:
    """Whether any batch was written; errors of the storage are raised."""
    return bool(folder_names(spark, out_dir))


def latest_per_key(spark: SparkSession, out_dir: str, keys: Sequence[str], values: Sequence[str],
                   schema: str, compact: bool = True, add: bool = False) -> DataFrame:
    """The row of the latest batch for every key in an update-mode output.

    With ``add``, batches hold the counts of their own rows alone, which are summed.

    Reads the newest snapshot (if any) plus the batches written after it, so
    the work does not grow with the age of the stream.  With ``compact``, the
    combined result becomes a new snapshot ``<out_dir>_snapshots/data/upto=<n>``
    (recorded in ``_snapshots/manifest``) and is returned from there.
    """
    if not _has_output(spark, out_dir):
        return spark.createDataFrame([], schema)
    snaps = f"{out_dir}_snapshots"
    upto = -1
    if _has_output(spark, f"{snaps}/manifest"):
        upto = spark.read.parquet(f"{snaps}/manifest").agg(F.max("upto")).first()[0]
    newer = spark.read.parquet(out_dir).where(F.col("batch") > upto)
    parts = [newer.select(*keys, *values, "batch")]
    if upto >= 0:
        parts.append(spark.read.parquet(f"{snaps}/data/upto={upto}").select(
            *keys, *values, F.lit(upto).cast("int").alias("batch")))
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    if add:
        latest = rows.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])
    else:
        latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("v")).select(
            *keys, *[F.col(f"v.{v}").alias(v) for v in values])
    if not compact:
        return latest
    last = newer.agg(F.max("batch")).first()[0]
    if last is None:
        return spark.read.parquet(f"{snaps}/data/upto={upto}")
    latest.write.mode("overwrite").parquet(f"{snaps}/data/upto={last}")
    spark.createDataFrame([(int(last),)], "upto long").write.mode("append").parquet(f"{snaps}/manifest")
    return spark.read.parquet(f"{snaps}/data/upto={last}")


def union_of_batches(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    if not _has_output(spark, out_dir):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(out_dir).drop("batch")


def _file_stream(spark: SparkSession, source_dir: str, schema: StructType, fmt: str = "parquet",
                 max_files: int | None = None, **options) -> DataFrame:
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(source_dir)


def streaming_word_count(spark: SparkSession, source_dir: str, schema: StructType, work_dir: str,
                         text_col: str = "line", max_files: int | None = None) -> DataFrame:
    """Running normalized word counts over arriving text-line files.

    Returns the current counts (word, count) after the arrived files are done.
    """
    lines = _file_stream(spark, source_dir, schema, max_files=max_files)
    counts = normalized_tokens(lines, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    writer = counts.writeStream.outputMode("update").foreachBatch(_batch_writer(f"{work_dir}/counts"))
    _run(writer, f"{work_dir}/checkpoint", "word_count")
    return latest_per_key(spark, f"{work_dir}/counts", ["word"], ["count"], "word string, count long")


def stream_merge_partial_counts(spark: SparkSession, source_dir: str, schema: StructType, work_dir: str,
                                max_files: int | None = None, report=print) -> DataFrame:
    """Running totals of word<TAB>count lines as count files arrive.

    Malformed lines never stop the stream: they are counted under a NULL
    word (words themselves are never NULL) and reported, not summed.
    """
    raw = _file_stream(spark, source_dir, schema, max_files=max_files)
    parts = F.split(F.col("line"), "\t", 2)
    bad = malformed_count_lines(raw)
    keyed = raw.select(
        F.when(~bad, F.try_element_at(parts, F.lit(1))).alias("word"),
        F.when(~bad, parse_count(F.try_element_at(parts, F.lit(2)))).alias("n"),
        bad.alias("bad"),
    )
    totals = keyed.groupBy("word").agg(F.sum("n").alias("count"), F.count_if("bad").alias("malformed"))
    writer = totals.writeStream.outputMode("update").foreachBatch(_batch_writer(f"{work_dir}/totals"))
    _run(writer, f"{work_dir}/checkpoint", "merge_counts")
    current = latest_per_key(spark, f"{work_dir}/totals", ["word"], ["count", "malformed"],
                             "word string, count long, malformed long")
    if report is not None:
        row = current.where(F.col("word").isNull()).select("malformed").first()
        report(f"malformed lines: {row.malformed if row else 0}")
    return current.where(F.col("word").isNotNull()).select("word", "count")


def stream_hourly_label_counts(spark: SparkSession, source_dir: str, schema: StructType, work_dir: str,
                               event_time: str = "captured_at", max_files: int | None = None,
                               report=print) -> DataFrame:
    """Per capture hour: rows, normal and anomalous counts, however late records arrive.

    Each batch writes the counts of its own records, one row per hour, and the hours
    are summed when they are read.  So no state is kept that could expire, and a batch
    that is repeated after a failure replaces its earlier output.  Records without a
    capture time are counted and reported.
    """
    write = _batch_writer(f"{work_dir}/hours")
    label, at = binary_label("attack"), F.col(event_time)

    def count_batch(rows: DataFrame, batch_id: int) -> None:
        hour = F.make_timestamp_ntz(F.year(at), F.month(at), F.day(at), F.hour(at), F.lit(0), F.lit(0))
        write(rows.groupBy(hour.alias("hour")).agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(label == 0.0).alias("normal"),
            F.count_if(label == 1.0).alias("anomalous")), batch_id)

    rows = _file_stream(spark, source_dir, schema, max_files=max_files)
    _run(rows.writeStream.foreachBatch(count_batch), f"{work_dir}/checkpoint", "hourly_labels")
    hours = latest_per_key(spark, f"{work_dir}/hours", ["hour"], ["rows", "normal", "anomalous"],
                           "hour timestamp_ntz, rows long, normal long, anomalous long", add=True)
    if report is not None:
        timeless = hours.where("hour IS NULL").first()
        report(f"records without a capture time: {timeless.rows if timeless else 0}")
    return hours.where("hour IS NOT NULL")


def ingest_connection_files(spark: SparkSession, landing_dir: str, work_dir: str,
                            source_name: Callable[[Column], Column] | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Load headerless connection CSV files into a table as they arrive.

    Files are read under the declared 42-column schema (unparsable fields
    become NULL) and each file is taken exactly once: the stream's checkpoint
    records processed files, and each batch also writes the list of files it
    loaded.  ``source_name`` maps the file URI to the stored file name (by
    default, the path below the landing folder).
    """
    csv = _file_stream(
        spark, landing_dir, connection_schema(), fmt="csv", max_files=max_files,
        header=False, mode="PERMISSIVE", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
        recursiveFileLookup=True,
    )
    path = F.col("_metadata.file_path")
    if source_name is None:
        root = landing_dir.rstrip("/")

        def source_name(p: Column) -> Column:
            return F.regexp_replace(p, r"^.*?" + _regex_literal(root) + "/", "")

    rows = csv.select(*CONNECTION_COLUMNS, source_name(path).alias("source_file"), path.alias("_file"))

    def write(df: DataFrame, batch_id: int) -> None:
        # The list of files comes from the written batch, so the CSV is parsed once.
        batch = f"{work_dir}/table/batch={batch_id}"
        df.write.mode("overwrite").parquet(batch)
        written = df.sparkSession.read.schema("_file string").parquet(batch)
        written.select(F.col("_file").alias("file")).distinct().write.mode("overwrite").parquet(
            f"{work_dir}/files/batch={batch_id}"
        )

    _run(rows.writeStream.foreachBatch(write), f"{work_dir}/checkpoint", "ingest_connections")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in connection_schema().fields)
    return union_of_batches(spark, f"{work_dir}/table", schema + ", source_file string").drop("_file")


def _regex_literal(text: str) -> str:
    """Quote a literal for use inside a Java regex."""
    return r"\Q" + text + r"\E"


def stream_score_connections(spark: SparkSession, source_dir: str, schema: StructType, model_dir: str,
                             work_dir: str, max_files: int | None = None, report=print) -> DataFrame:
    """Score arriving connection records with a stored pipeline model.

    The model is loaded from ``model_dir`` (never refitted).  Rows with a
    NULL or NaN numeric feature are not scored; each batch records how many.
    """
    from pyspark.ml.functions import vector_to_array

    model = PipelineModel.load(model_dir)
    rows = _file_stream(spark, source_dir, schema, max_files=max_files)

    def write_batch(df: DataFrame, batch_id: int) -> None:
        df.agg(F.count_if(~valid_row(df, NUMERIC_FEATURES)).alias("unscored")).write.mode(
            "overwrite").parquet(f"{work_dir}/unscored/batch={batch_id}")
        scored = model.transform(df)
        scored.select(
            "conn_id", "captured_at", "prediction",
            F.element_at(vector_to_array("probability"), 2).alias("probability"),
        ).write.mode("overwrite").parquet(f"{work_dir}/scored/batch={batch_id}")

    _run(rows.writeStream.foreachBatch(write_batch), f"{work_dir}/checkpoint", "score_connections")
    if report is not None and _has_output(spark, f"{work_dir}/unscored"):
        total = spark.read.parquet(f"{work_dir}/unscored").agg(F.sum("unscored")).first()[0]
        report(f"unscored rows: {total}")
    return union_of_batches(spark, f"{work_dir}/scored",
                            "conn_id long, captured_at timestamp_ntz, prediction double, probability double")
