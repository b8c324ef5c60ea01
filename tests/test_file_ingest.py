"""Loading connection files as they arrive."""

from vantage.schemas import CONNECTION_COLUMNS
from vantage.streaming import jobs


def test_each_line_is_read_once_and_each_file_listed(spark, tmp_dir, monkeypatch):
    queries, run = [], jobs._run
    monkeypatch.setattr(jobs, "_run", lambda *args: queries.append(run(*args)))
    # Records made up for this test: zeros and a class name.
    line = "0," * (len(CONNECTION_COLUMNS) - 1) + "normal"
    for name, lines in (("a", 3), ("b", 2)):
        spark.createDataFrame([(line,)] * lines, "value string").coalesce(1).write.text(f"{tmp_dir}/in/{name}")
        table = jobs.ingest_connection_files(spark, f"{tmp_dir}/in", f"{tmp_dir}/work")
    assert table.columns == [*CONNECTION_COLUMNS, "source_file"]
    assert sorted(r["count"] for r in table.groupBy("source_file").count().collect()) == [2, 3]
    assert spark.read.parquet(f"{tmp_dir}/work/files").count() == 2
    assert sum(p["numInputRows"] for q in queries for p in q.recentProgress) == 5
