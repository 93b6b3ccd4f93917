import contextlib
import io

from scholarflow.__main__ import main
from scholarflow.jobs import JOBS


def test_list_names_every_job():
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        main(["list"])
    listed = {line.split()[0] for line in out.getvalue().splitlines() if line.strip()}
    assert listed == set(JOBS)


def test_run_writes_a_job_result(spark, sf001, scratch):
    target = f"{scratch}/cli-out"
    main(["run", "count_by_year", sf001, "--out", target])
    assert spark.read.parquet(target).columns == ["year", "papers"]


def test_ingest_and_import_commands(spark, scratch):
    import gzip
    import json
    import os

    dumps = f"{scratch}/cli-dumps"
    os.makedirs(dumps, exist_ok=True)
    # Made-up dump records for the test.
    for n in (3, 4):
        with gzip.open(f"{dumps}/{n}.json.gz", "wt") as fh:
            json.dump({"items": [{"DOI": f"10.5555/c{n}.{i}", "type": "journal-article"} for i in range(2)]}, fh)
    main(["ingest-dumps", dumps, f"{scratch}/cli-works", "--per-batch", "1"])
    assert spark.read.parquet(f"{scratch}/cli-works").count() == 4
    csv_path = f"{scratch}/cli-export.csv"
    with open(csv_path, "w") as fh:
        fh.write('Key,Title,Abstract Note\nK1,"A, b","x ""y"""\n')
    main(["import-csv", csv_path, "--id", "Key", "--text", "Abstract Note", "--table", "cli_list"])
    assert [tuple(r) for r in spark.table("cli_list").collect()] == [("K1", "A, b", 'x "y"')]
