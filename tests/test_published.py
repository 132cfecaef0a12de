"""Publishing several tables as one result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from graphloom.sinks.published import PublishedTables


def tables(spark, value, stops_at=None):
    fail = F.raise_error(F.lit("stopped here")).cast("bigint")
    return {name: spark.range(3).select((fail if name == stops_at else F.lit(value)).alias("value")) for name in "abc"}


def values(published):
    return {r.value for name in "abc" for r in published.read(name).collect()}


def test_a_run_stopped_at_any_table_changes_nothing(spark, tmp_path):
    published = PublishedTables(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        published.read("a")
    published.publish(tables(spark, 1))
    for name in "abc":
        with pytest.raises(Exception, match="stopped here"):
            published.publish(tables(spark, 2, stops_at=name))
        assert values(published) == {1}
    published.publish(tables(spark, 3))
    assert values(published) == {3}


def test_the_last_of_many_results_counts(spark, tmp_path):
    published = PublishedTables(spark, str(tmp_path))
    results = [published.new_result() for _ in range(12)]
    for result in results:
        published.switch_to(result)
    assert published.current() == results[-1]
