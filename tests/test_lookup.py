import contextlib
import io

from churnlens.operators.lookup import fits_broadcast, join_lookup
from tests.conftest import assert_same_rows


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


def test_lookup_join_is_the_same_with_and_without_broadcast(spark):
    rows = spark.createDataFrame([(i, f"k{i % 3}" if i % 5 else None) for i in range(40)], "id int, key string")
    lookup = spark.createDataFrame([("k0", 10), ("k1", 11), ("k9", 19)], "key string, value int")
    small = join_lookup(rows, lookup, "key")
    large = join_lookup(rows, lookup, "key", max_rows=2)
    assert fits_broadcast(lookup, 3) and not fits_broadcast(lookup, 2)
    assert_same_rows(small.collect(), large.collect())
    assert small.filter("value is null").count() == sum(1 for i in range(40) if not (i % 5 and i % 3 in (0, 1)))
    assert "BroadcastHashJoin" in _plan(small)
