"""What batches changed in the users' histories."""

from __future__ import annotations

import hashlib

from tollgate.operators.batch_history import compact_ids


def test_hashed_ids_are_compared_as_bytes_in_the_same_order(spark):
    hashes = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(50)]
    rows = compact_ids(spark.createDataFrame([(h,) for h in hashes] + [(None,)], "transaction_id string"))
    found = [r[0] for r in rows.orderBy("transaction_id").collect()]
    assert found[0] is None and [bytes(b).hex() for b in found[1:]] == sorted(hashes)


def test_other_ids_stay_as_they_are(spark):
    for other in ("TX-1", "AB", "abc", "ab\n"):
        rows = compact_ids(spark.createDataFrame([("ab",), (other,)], "transaction_id string"))
        assert {r[0] for r in rows.collect()} == {"ab", other}
