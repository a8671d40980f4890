import datetime as dt
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitwall.operators.merge import upsert

SCHEMA = "k string, v int, batch_id string"
T0 = dt.datetime(2025, 1, 1)


def _target(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).withColumns({
        "created_timestamp": F.lit(T0).cast("timestamp"),
        "updated_timestamp": F.lit(T0).cast("timestamp"),
    })


def test_upsert_cases(spark):
    target = _target(spark, [("only_t", 1, "b2"), ("newer", 2, "b3"), ("same", 3, "b2"), ("older", 4, "b1")])
    source = spark.createDataFrame(
        [("only_s", 10, "b2"), ("newer", 20, "b2"), ("same", 30, "b2"), ("older", 40, "b2")], SCHEMA)
    now = F.lit(dt.datetime(2025, 6, 1)).cast("timestamp")
    out = {r["k"]: r for r in upsert(target, source, ["k"], True, now).collect()}
    assert out["only_t"]["v"] == 1 and out["only_t"]["updated_timestamp"] == T0
    assert out["only_s"]["v"] == 10 and out["only_s"]["created_timestamp"] == dt.datetime(2025, 6, 1)
    assert out["newer"]["v"] == 2 and out["newer"]["batch_id"] == "b3"
    assert out["same"]["v"] == 30 and out["same"]["created_timestamp"] == T0
    assert out["older"]["v"] == 40 and out["older"]["updated_timestamp"] == dt.datetime(2025, 6, 1)
    unguarded = {r["k"]: r for r in upsert(target, source, ["k"], False, now).collect()}
    assert unguarded["newer"]["v"] == 20


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("abcd"), st.integers(0, 9), st.sampled_from(["b1", "b2", "b3"])),
                min_size=1, max_size=12),
       st.randoms(use_true_random=False))
def test_guarded_upsert_ignores_batch_order(spark, rows, rnd):
    # One row per key and batch, as cleaning leaves them.
    per = {}
    for k, v, b in rows:
        per[(k, b)] = v
    batches = sorted({b for _, b in per})
    now = F.lit(T0).cast("timestamp")

    def load(order):
        state = None
        for b in order:
            src = spark.createDataFrame([(k, v, bb) for (k, bb), v in per.items() if bb == b], SCHEMA)
            state = upsert(state, src, ["k"], True, now)
        return sorted((r["k"], r["v"], r["batch_id"]) for r in state.collect())

    shuffled = batches[:]
    rnd.shuffle(shuffled)
    expected = sorted((k, v, b) for (k, b), v in per.items()
                      if b == max(bb for (kk, bb) in per if kk == k))
    assert load(batches) == expected
    assert load(shuffled) == expected
    assert load(batches + batches) == expected
