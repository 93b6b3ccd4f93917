"""Run one job over a table folder from the command line.

    python -m scholarflow list
    python -m scholarflow run build_corpus /data/tables --show 20
    python -m scholarflow run count_by_affiliation /data/tables --out /data/reports/affiliations
    python -m scholarflow ingest-dumps /data/dumps /data/works --wide-authors
    python -m scholarflow build-corpus /data/works --keyword heat --keyword mortality --table heat_papers
    python -m scholarflow import-csv /data/export.csv --id Key --text "Abstract Note" --table my_list

On a cluster, submit the same module with spark-submit and leave --master unset.
"""

from __future__ import annotations

import argparse

from scholarflow.jobs import JOBS
from scholarflow.plans.corpus import DEFAULT_CORPUS_TABLE, DEFAULT_KEYWORDS, build_corpus_from_ingest, import_csv_file
from scholarflow.plans.works import ingest_dumps
from scholarflow.session import create_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="scholarflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the available jobs")
    run = sub.add_parser("run", help="run a job over a table folder")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables_dir")
    run.add_argument("--out", help="write the result as Parquet to this folder")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    ingest = sub.add_parser("ingest-dumps", help="ingest *.json.gz dump files into a works folder")
    ingest.add_argument("dump_root")
    ingest.add_argument("out_dir")
    ingest.add_argument("--wide-authors", action="store_true", help="add four author slots as columns")
    ingest.add_argument("--per-batch", type=int, help="dump files per output batch (default 200)")
    build = sub.add_parser("build-corpus", help="store the keyword corpus of an ingested works folder")
    build.add_argument("works_dir")
    build.add_argument("--keyword", action="append", help="regular expression the abstract must match; repeatable")
    build.add_argument("--table", default=DEFAULT_CORPUS_TABLE)
    imp = sub.add_parser("import-csv", help="store a reference-manager CSV export as a corpus table")
    imp.add_argument("csv_path")
    imp.add_argument("--id", default="key", help="id column, renamed uuid")
    imp.add_argument("--text", default="abstract_note", help="text column, renamed abstract")
    imp.add_argument("--table", default="csv_papers")
    for p in (run, ingest, build, imp):
        p.add_argument("--master", help="Spark master, e.g. local[8]; unset on a cluster")
        p.add_argument("--shuffle-partitions", type=int)
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return

    spark = create_session(master=args.master, shuffle_partitions=args.shuffle_partitions)
    if args.command == "ingest-dumps":
        works = ingest_dumps(spark, args.dump_root, args.out_dir, wide_authors=args.wide_authors, per_batch=args.per_batch)
        print(f"{args.out_dir}: {works.count()} works")
        return
    if args.command == "build-corpus":
        table = build_corpus_from_ingest(spark, args.works_dir, args.keyword or DEFAULT_KEYWORDS, args.table)
        print(f"{args.table}: {table.count()} rows")
        return
    if args.command == "import-csv":
        table = import_csv_file(spark, args.csv_path, args.id, args.text, args.table)
        print(f"{args.table}: {table.count()} rows")
        return
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=80)
    if not args.out and not args.show:
        print(f"{args.job}: {result.count()} rows")


if __name__ == "__main__":
    main()
