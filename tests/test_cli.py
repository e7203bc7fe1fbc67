"""The command line resolves queries by name and writes their results."""

import pytest

from rowsift.__main__ import find, main
from rowsift.plans import row_flagging
from tests.compare import data_dir


def test_find():
    assert find("check_results") is row_flagging.check_results
    with pytest.raises(SystemExit):
        find("no_such_query")


def test_writes_result(spark, tmp_path):
    out = str(tmp_path / "checks")
    main(["check_results", data_dir("sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() == 12
