"""The command line runs a job and a load."""

from __future__ import annotations

import os

from feedkeep.__main__ import main


def test_job_writes_parquet(spark, tables_dir, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    main(["--master", "local[2]", "job", "products_per_department", tables_dir, "--out", out])
    assert spark.read.parquet(out).count() > 0


def test_ingest_reports_counts(spark, scratch_dir, capsys):
    raw = os.path.join(scratch_dir, "raw")
    os.makedirs(raw)
    # Made-up catalog lines: one valid, one without a key.
    with open(os.path.join(raw, "p.csv"), "w") as f:
        f.write('product_id,department_id,department,product_name\n1,3,bakery,"Rye, dark"\n,4,misc,x\n')
    main(["--master", "local[2]", "ingest", "products", raw, os.path.join(scratch_dir, "t"),
          os.path.join(scratch_dir, "r")])
    assert '"rows_read": 2, "rows_rejected": 1' in capsys.readouterr().out
