"""The command-line entry runs a job and writes its result."""

import os
import tempfile
import uuid

import pytest

from orderlens.__main__ import available, main
from orderlens.plans.quality import QualityGateError


def test_lists_jobs():
    jobs = available()
    assert "customer_metrics" in jobs and "daily_sales" in jobs and len(jobs) > 40


def test_writes_output(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "monthly")
    main(["monthly_sales_summary", sf001, "--output", out])
    written = spark.read.parquet(out)
    assert written.columns == ["month", "total_orders", "total_revenue", "avg_order_value",
                               "unique_customers"]
    assert written.count() > 0
    main(["top_customers_by_revenue", sf001, "--param", "k=3", "--param", "as_of=2026-07-01",
          "--output", out + "_top"])
    assert spark.read.parquet(out + "_top").count() == 3


def test_failed_checks_fail_the_command(spark, sf001):
    # The shop tables hold products without a positive price.
    with pytest.raises(QualityGateError):
        main(["staging_quality_checks", sf001])
    database = f"staging_{uuid.uuid4().hex[:8]}"
    root = tempfile.mkdtemp(prefix="run-")
    with pytest.raises(QualityGateError):
        main(["staging_ingest_job", sf001, "--param", f"database={database}", "--param", f"root={root}"])
    marts = f"analytics_{uuid.uuid4().hex[:8]}"
    try:
        main(["analytics_refresh_job", sf001, "--param", f"database={marts}", "--param", f"root={root}",
              "--param", f"staging={database}"])
    except QualityGateError:
        pass
    assert spark.table(f"{marts}.mart_row_counts").first().products == spark.table(f"{database}.products").distinct().count()
