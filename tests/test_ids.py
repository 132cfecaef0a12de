"""Dense ids: exactly 1..N in key order, whatever the input order or partitioning."""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from graphloom.operators.ids import dense_ids
from graphloom.session import new_run_dir


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.sets(st.text(max_size=6), max_size=60), parts=st.integers(min_value=1, max_value=7),
       seed=st.integers(min_value=0, max_value=1000))
def test_dense_and_ordered(spark, keys, parts, seed):
    keys = list(keys)
    random.Random(seed).shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(parts)
    got = dense_ids(df, [F.col("k").asc()], "id", num_partitions=parts).collect()
    ids = sorted((r["id"], r["k"]) for r in got)
    assert [i for i, _ in ids] == list(range(1, len(keys) + 1))
    assert [k for _, k in ids] == sorted(keys, key=lambda s: s.encode("utf-8"))


def test_thousand_keys_with_staging(spark):
    keys = [f"k{i:05d}" for i in range(1005)]
    random.Random(7).shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(5)
    got = dense_ids(df, [F.col("k").asc()], stage_path=new_run_dir(spark, "ids")).collect()
    assert sorted((r["id"], r["k"]) for r in got) == list(enumerate(sorted(keys), start=1))


def test_empty_input(spark):
    df = spark.createDataFrame([], "k string")
    assert dense_ids(df, [F.col("k").asc()]).count() == 0
