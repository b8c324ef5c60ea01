"""The command-line jobs on small files the tests write."""

import os

from vantage import cli


def test_wordcount_commands(spark, tmp_dir):
    src = os.path.join(tmp_dir, "in.txt")
    with open(src, "w") as f:
        f.write("‘Quiet Water Cold Water’\n")
    skip = os.path.join(tmp_dir, "skip.txt")
    with open(skip, "w") as f:
        f.write("[‘’]\n\n")
    out = {}
    for job, extra in (("wordcount", []), ("wordcount-normalized", []), ("wordcount-filtered", ["--skip", skip])):
        path = os.path.join(tmp_dir, job)
        assert cli.main([job, *extra, src, path]) == 0
        out[job] = sorted(r.value for r in spark.read.text(path).collect())
    assert out["wordcount"] == ["('Cold', 1)", "('Water', 1)", "('Water’', 1)", "('‘Quiet', 1)"]
    assert out["wordcount-normalized"] == ["cold\t1", "water\t1", "water’\t1", "‘quiet\t1"]
    assert out["wordcount-filtered"] == ["cold\t1", "quiet\t1", "water\t2"]


def test_tree_command_without_key(spark, sf01, tmp_dir):
    from vantage.schemas import CONNECTION_COLUMNS

    src = os.path.join(tmp_dir, "csv")
    (spark.read.parquet(f"{sf01}/connections.parquet").select(*CONNECTION_COLUMNS).limit(3000)
     .write.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(src))
    out = os.path.join(tmp_dir, "tree")
    assert cli.main(["tree", "2", src, out, "--no-key"]) == 0
    runs = spark.read.option("header", True).csv(f"{out}/runs").collect()
    assert len(runs) == 2 and all(float(r.test_accuracy) > 0.5 for r in runs)
    assert spark.read.option("header", True).csv(f"{out}/summary").count() == 2
