"""Run one job from the command line and write its result as Parquet.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/textsieve \
        -m textsieve evaluation_report /data/mail_tables /data/out/report

or ``python -m textsieve --list`` for the job names.  Three jobs take paths
instead of a folder of tables:

    python -m textsieve archive_files_to_csv MANIFEST_PARQUET ARCHIVE_ROOT CSV_FOLDER
    python -m textsieve extend_corpus MANIFEST_PARQUET ARCHIVE_ROOT CORPUS_FOLDER
    python -m textsieve csv_to_spam_model CSV_FOLDER MODEL_FOLDER REPORT
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from textsieve.plans import archives, classifier, corpus_stats, csv_jobs, inbound, model_checks, normalization, streams

_MODULES = (normalization, corpus_stats, classifier, model_checks, archives, csv_jobs, inbound, streams)
# Jobs on three paths.
_ON_PATHS = ("archive_files_to_csv", "extend_corpus", "csv_to_spam_model")


def jobs() -> dict:
    """Every public job taking ``(spark, data_dir)``, by name."""
    out = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            returns = sig.return_annotation
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and returns in ("DataFrame",
                                                                                 sig.empty):
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="textsieve", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("paths", nargs="*", help="folder of <table>.parquet inputs and where to write "
                        "the result (Parquet), or the three paths of a job on paths")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--mode", default="errorifexists",
                        help="write mode for the result (default: errorifexists)")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted([*available, *_ON_PATHS])))
        return 0
    if args.job not in (*available, *_ON_PATHS) or len(args.paths) != (3 if args.job in _ON_PATHS else 2):
        parser.error("give a known job and all of its paths")
    spark = SparkSession.builder.appName(f"textsieve {args.job}").getOrCreate()
    *sources, output = args.paths
    if args.job == "archive_files_to_csv":
        manifest, root = sources
        archives.archive_files_to_csv(spark, spark.read.parquet(manifest), root, output, args.mode)
        return 0
    if args.job == "extend_corpus":
        manifest, root = sources
        archives.extend_corpus_from_files(spark, spark.read.parquet(manifest), root, output)
        return 0
    job = csv_jobs.csv_to_spam_model if args.job == "csv_to_spam_model" else available[args.job]
    job(spark, *sources).write.mode(args.mode).parquet(output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
