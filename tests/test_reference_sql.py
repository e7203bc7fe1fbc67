"""Every query with reference SQL gives the same rows as DuckDB running that
SQL over the same tables."""

import pytest

from rowsift.plans import (audit,
                           row_flagging)
from rowsift.streaming import dedup
from tests.compare import data_dir, diff, duck


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    folder = data_dir(request.param)
    return folder, duck(folder)


def test_reference_sql_finds_something(tables):
    """The derived counts are not all zero, so the comparisons test something."""
    folder, con = tables
    for sql in (audit.INVALID_PRICES_AUDIT_SQL, row_flagging.DUPLICATE_FLAGS_SQL, audit.REVENUE_MISMATCHES_SQL,
                audit.SHIP_BEFORE_ORDER_AUDIT_SQL, row_flagging.QUARANTINED_ROWS_SQL):
        assert con.execute(f"SELECT count(*) FROM ({sql})").fetchone()[0] > 0


def test_stuck_sender(spark, tables):
    """Three weeks of messages, a third of them one order sent all the time."""
    folder, con = tables
    con.execute("CREATE OR REPLACE VIEW order_feed AS SELECT * FROM "
                f"read_parquet('{folder}/order_feed.parquet') WHERE received_at < TIMESTAMP '2024-01-20'")
    batch = spark.read.parquet(f"{folder}/order_feed.parquet").where("received_at < timestamp_ntz'2024-01-20'")
    kept, _ = dedup.dedup_batch(batch, None, order=("received_at", "message_id"))
    assert diff(kept, con, dedup.STREAMING_DEDUP_ORDERS_SKEW_SQL) is None
