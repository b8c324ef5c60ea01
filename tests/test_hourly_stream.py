"""Hourly counts from files that arrive in several deliveries."""

from datetime import datetime, timedelta

from vantage.streaming.jobs import stream_hourly_label_counts


def test_very_late_records_count_in_their_hour_after_a_restart(spark, tmp_dir):
    start = datetime(2026, 3, 2, 10, 30)
    kind = "captured_at timestamp_ntz, attack string"

    def deliver(rows):
        spark.createDataFrame(rows, kind).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/in")
        said = []
        got = stream_hourly_label_counts(spark, f"{tmp_dir}/in", spark.createDataFrame([], kind).schema,
                                         f"{tmp_dir}/work", report=said.append)
        return {r.hour: (r.rows, r.normal, r.anomalous) for r in got.collect()}, said

    first, late = start.replace(minute=0), start + timedelta(hours=100)
    assert deliver([(start, "normal"), (late, "anomaly")])[0] == {
        first: (1, 1, 0), late.replace(minute=0): (1, 0, 1)}
    hours, said = deliver([(start, None), (start + timedelta(minutes=20), "normal."), (None, "normal")])
    assert hours == {first: (3, 2, 1), late.replace(minute=0): (1, 0, 1)}
    assert said == ["records without a capture time: 1"]
