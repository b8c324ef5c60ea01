"""Command-line jobs, for ``spark-submit`` or ``python -m vantage``.

    tree <num_runs> <input>... <output_dir> [--no-key]
    logistic <num_runs> <input>... <output_csv> [--no-key]
    wordcount <input>... <output_dir>
    wordcount-normalized <input>... <output_dir>
    wordcount-filtered [--skip FILE]... [--case-sensitive] <input>... <output_dir>

Inputs are files or folders.  The hold-out jobs expect headerless connection
CSV led by a ``conn_id`` column; with ``--no-key`` the 42 columns stand alone
and the split keys on a hash of each row's content.
"""

from __future__ import annotations

import argparse
import sys

from vantage.operators import text as ops
from vantage.plans import jobs
from vantage.session import build_session
from vantage.sources.patterns import scan_skip_patterns
from vantage.sources.sinks import sink_text_counts
from vantage.sources.text import scan_text_lines


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="vantage")
    sub = p.add_subparsers(dest="job", required=True)
    for name in ("tree", "logistic"):
        j = sub.add_parser(name)
        j.add_argument("num_runs", type=int)
        j.add_argument("paths", nargs="+", help="inputs, then the output")
        j.add_argument("--no-key", action="store_true")
    for name in ("wordcount", "wordcount-normalized", "wordcount-filtered"):
        j = sub.add_parser(name)
        j.add_argument("paths", nargs="+", help="inputs, then the output")
        if name == "wordcount-filtered":
            j.add_argument("--skip", action="append", default=[])
            j.add_argument("--case-sensitive", action="store_true")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if len(args.paths) < 2:
        raise SystemExit("give at least one input and an output")
    inputs, output = args.paths[:-1], args.paths[-1]
    spark = build_session(f"vantage-{args.job}")
    if args.job == "tree":
        jobs.tree_holdout_job(spark, inputs, output, num_runs=args.num_runs, keyed=not args.no_key).show()
    elif args.job == "logistic":
        jobs.logistic_holdout_job(spark, inputs, output, num_runs=args.num_runs, keyed=not args.no_key).show()
    else:
        lines = scan_text_lines(spark, inputs)
        if args.job == "wordcount":
            sink_text_counts(ops.word_count_exact(lines), output, template="tuple")
        elif args.job == "wordcount-normalized":
            sink_text_counts(ops.word_count_normalized(lines), output, template="tab")
        else:
            patterns: list[str] = []
            if args.skip:
                rows = scan_skip_patterns(spark, args.skip).orderBy("list_name", "position").collect()
                patterns = list(dict.fromkeys(r.pattern for r in rows))
            counts = ops.word_count_filtered(lines, patterns, case_sensitive=args.case_sensitive)
            sink_text_counts(counts, output, template="tab")
            total = ops.input_word_total(lines, patterns, case_sensitive=args.case_sensitive).first()[0]
            print(f"INPUT_WORDS={total}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
