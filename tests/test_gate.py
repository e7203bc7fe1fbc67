import datetime as dt
import math

from rowsift.operators.gate import publish_gate


def test_gate_compares_with_earlier_files(spark):
    """Files over several days, two arriving at one moment, against plain sums."""
    sizes = [(40, 2), (30, 1), (50, 30), (10, 0), (1, 1), (60, 14), (20, 5)]
    start = dt.datetime(2024, 3, 1, 9)
    rows = [(f"f{i}", start + dt.timedelta(hours=10 * (i // 2)), "CRITICAL" if n < bad else "")
            for i, (size, bad) in enumerate(sizes) for n in range(size)]
    got = {r[0]: tuple(r)[1:] for r in publish_gate(spark.createDataFrame(rows, "source_file string, ingested_at timestamp_ntz, _severity string")).collect()}
    assert got["f0"] == (40, 2, None, None, True)
    for i, (size, bad) in list(enumerate(sizes))[1:]:
        share = sum(b for _, b in sizes[:i]) / sum(s for s, _ in sizes[:i])
        limit = share + 3 * math.sqrt(share * (1 - share) / size)
        assert got[f"f{i}"] == (size, bad, share, limit, bad / size <= limit)
    assert not got["f2"][4] and got["f6"][4]
