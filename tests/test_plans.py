"""Physical plans: built-in expressions only, one shuffle per count, pruned scans."""

from vantage.operators import text as ops
from vantage.plans import connections as conn


def plan(df):
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_word_counts_run_without_python_and_shuffle_once(spark, sf01):
    lines = spark.read.parquet(f"{sf01}/text_lines.parquet")
    for df in (ops.word_count_exact(lines), ops.word_count_normalized(lines),
               ops.word_count_filtered(lines, ["[.,]", r"\d+"])):
        p = plan(df)
        assert "Python" not in p
        assert p.count("Exchange hashpartitioning") == 1
        assert "HashAggregate" in p


def test_rule_runs_read_only_needed_columns(spark, sf01):
    p = plan(conn.rule_holdout_runs(spark, sf01))
    assert "Python" not in p
    read = p[p.index("ReadSchema"):].split("\n")[0]
    for col in ("conn_id", "attack", "serror_rate", "rerror_rate", "num_failed_logins"):
        assert col in read
    assert "dst_host" not in read and "src_bytes" not in read


def test_host_share_aggregates_partially_before_the_shuffle(spark, sf01):
    p = plan(conn.label_share_by_host(spark, sf01))
    # A partial aggregate before the exchange and a final one after it.
    assert p.count("HashAggregate") >= 2
    assert p.index("HashAggregate") < p.index("Exchange") < p.rindex("HashAggregate")
