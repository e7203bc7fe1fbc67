"""Plan shape: rule and audit plans stay in the JVM, single-aggregate
reports scan the table once, filters and projections reach the scan, and
keep-first uses no window over a whole key group."""

import pytest

from rowsift.operators.remediate import clean_table
from rowsift.plans import audit, row_flagging
from rowsift.sources.tables import ARRIVAL_TOTAL, read_province_codes, read_raw_orders
from tests.compare import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def clean_orders(spark, folder):
    """The plan behind the stored clean table."""
    return clean_table(read_raw_orders(spark, folder), read_province_codes(spark, folder), ARRIVAL_TOTAL)


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.mark.parametrize("fn", [row_flagging.flagged_orders, row_flagging.check_results, audit.audit_dashboard,
                                clean_orders, audit.invalid_prices_audit])
def test_no_python_in_plan(spark, folder, fn):
    text = plan(fn(spark, folder))
    assert "EvalPython" not in text and "PythonUDF" not in text


@pytest.mark.parametrize("fn", [audit.null_counts, audit.completeness, audit.audit_dashboard])
def test_one_scan(spark, folder, fn):
    assert plan(fn(spark, folder)).count("FileScan parquet") == 1


def test_listing_prunes_columns(spark, folder):
    text = plan(audit.invalid_prices_audit(spark, folder))
    assert "ReadSchema: struct<source_file:string,line_no:bigint,order_id:string,customer_id:string,unit_price:string>" in text


def test_keep_first_has_no_window(spark, folder):
    for fn in (row_flagging.duplicate_flags, clean_orders, row_flagging.flagged_orders):
        assert "Window" not in plan(fn(spark, folder))
