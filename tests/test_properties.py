"""Properties checked against brute-force Python on generated rows."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from snapweave.operators import aggregate as agg
from snapweave.plans.documents import keyed_documents

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Small keys so that one key often holds most rows; values with nulls and repeats.
keys = st.one_of(st.none(), st.integers(min_value=1, max_value=4))
values = st.one_of(st.none(), st.sampled_from(["a", "b", " 0c", "a"]))


@SETTINGS
@given(rows=st.lists(st.tuples(keys, values), max_size=40), chunk=st.integers(min_value=1, max_value=7))
def test_collect_ordered_equals_brute_force(spark, rows, chunk):
    # positions are shuffled so that export order differs from insertion order
    data = [(k, (i * 7919) % 1009, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k BIGINT, seq BIGINT, v STRING").repartition(3)
    got = {r.cod: r.ct for r in agg.collect_ordered(df, "k", "seq", "v", chunk=chunk).collect()}
    want = defaultdict(list)
    for k, seq, v in sorted(data, key=lambda r: r[1]):
        if k is not None:
            want[k].append(v)
    assert got == dict(want)


@SETTINGS
@given(rows=st.lists(st.tuples(keys, st.one_of(st.none(), st.integers(0, 3)), st.one_of(st.none(), st.integers(0, 9))),
                     max_size=40))
def test_pivot_sum_equals_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k BIGINT, g INT, v BIGINT").repartition(2)
    got = {r.cod: dict(r.measures) for r in agg.pivot_sum(df, "k", "g", "v", "p_").collect()}
    usable = [(k, g, v) for k, g, v in rows if k is not None and g is not None]
    grades = sorted({g for _, g, _ in usable})
    want = {}
    for k in {k for k, _, _ in usable}:
        cells = {}
        for g in grades:
            mine = [v for kk, gg, v in usable if kk == k and gg == g]
            cells[f"p_{g}"] = sum(v or 0 for v in mine) if mine else None
        want[k] = cells
    assert got == want


@SETTINGS
@given(codes=st.lists(st.integers(min_value=-5, max_value=30), unique=True, max_size=12),
       n=st.integers(min_value=1, max_value=5))
def test_shards_hold_each_key_once(spark, codes, n):
    import json

    df = spark.createDataFrame([(c, c * 2) for c in codes], "cod BIGINT, v BIGINT")
    from pyspark.sql import functions as F

    docs = keyed_documents(spark, df, "cod", F.col("v").cast("string"), n=n).collect()
    assert sorted(r.shard for r in docs) == list(range(n))
    merged = {}
    for r in docs:
        d = json.loads(r.document)
        assert all(int(k) % n == r.shard for k in d)
        merged.update(d)
    assert merged == {str(c): c * 2 for c in codes}
