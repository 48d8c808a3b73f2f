"""The command-line runner finds every job and writes results."""

from __future__ import annotations

import os

from stockflow.__main__ import main


def test_run_writes_parquet(spark, sf0001, scratch):
    out = os.path.join(scratch, "lead")
    assert main(["run", "supplier_lead_times", "--tables", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(
        os.path.join(sf0001, "purchasing_suppliers.parquet")).count()
    assert main(["run", "no_such_job", "--tables", sf0001]) == 2
