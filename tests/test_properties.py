"""Properties of the row-flagging run: rows are conserved, severities
partition the table, clean input scores 100, empty input raises nothing,
and results do not depend on partitioning."""

import pytest
from pyspark.sql import functions as F

from rowsift.operators import remediate as R
from rowsift.operators import reports
from rowsift.operators.validation import flag_orders
from rowsift.plans import jobs
from rowsift.sources.tables import ARRIVAL_TOTAL, read_raw_orders
from tests.compare import data_dir
from tests.orders import ORDER, order, table


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rows_are_conserved(spark, scale):
    s = jobs.validation_run(spark, data_dir(scale)).first()
    assert s["critical_rows"] + s["warning_rows"] + s["info_rows"] + s["clean_rows"] == s["total_rows"]
    assert s["deduplicated_rows"] == s["quarantined_rows"] + s["kept_rows"]
    assert s["quarantined_rows"] > 0 and s["total_rows"] > s["deduplicated_rows"]


def test_rerun_rewrites_identical_outputs(spark):
    from rowsift.session import job_dir
    folder = data_dir("sf0.001")
    out = job_dir(spark, "validation_run", folder)
    first = jobs.validation_run(spark, folder).collect()
    tables = ("flagged", "remediated", "quarantined", "check_results")
    before = {t: sorted(map(tuple, spark.read.parquet(f"{out}/{t}").collect()), key=repr) for t in tables}
    assert jobs.validation_run(spark, folder).collect() == first
    for t in tables:
        assert sorted(map(tuple, spark.read.parquet(f"{out}/{t}").collect()), key=repr) == before[t]


def test_clean_input_scores_100(spark, codes):
    flagged = flag_orders(table(spark, [], filler=400), codes, ORDER)
    assert reports.severity_distribution(flagged).where("severity = 'CLEAN'").first()["share"] == 1.0


def test_empty_input(spark, codes):
    empty = table(spark, [order(1)], filler=0).where(F.lit(False))
    flagged = flag_orders(empty, codes, ORDER)
    assert {r["affected"] for r in reports.check_results(flagged).collect()} == {0}
    assert [r["share"] for r in reports.severity_distribution(flagged).collect()] == [None] * 4
    assert R.remediated_rows(flagged, ids=["_pos"]).count() == 0


def test_flags_do_not_depend_on_partitioning(spark, codes):
    raw = read_raw_orders(spark, data_dir("odd"))
    a = flag_orders(raw.repartition(11), codes, ARRIVAL_TOTAL).select("source_file", "line_no", "_issues", "_severity")
    b = flag_orders(raw.coalesce(1), codes, ARRIVAL_TOTAL).select("source_file", "line_no", "_issues", "_severity")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_score_and_summary_reports(spark, codes):
    rows = [order(1, unit_price="0"), order(2, customer_name=" Ann"), order(3), order(3)]
    flagged = flag_orders(table(spark, rows, filler=36), codes, ORDER)
    s = reports.quality_score(flagged).first()
    assert (s["rows"], s["clean_rows"], s["quality_score"]) == (40, 37, 92.5)
    r = R.remediation_summary(flagged).first()
    assert (r["total_rows"], r["deduplicated_rows"], r["quarantined_rows"], r["kept_rows"]) == (40, 39, 1, 38)
    assert r["retention_pct"] == 95.0


def test_audit_rerun_keeps_stored_tables(spark):
    import os
    from rowsift.session import job_dir
    folder = data_dir("odd")
    first = jobs.audit_run(spark, folder).collect()
    out = job_dir(spark, "audit_run", folder)

    def stamps(name):
        path = out + "/" + name
        return sorted((f, os.path.getmtime(os.path.join(path, f))) for f in os.listdir(path))
    before = (stamps("sales_raw"), stamps("sales_clean"))
    assert jobs.audit_run(spark, folder).collect() == first
    assert (stamps("sales_raw"), stamps("sales_clean")) == before
