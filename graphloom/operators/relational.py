"""Relational building blocks that need more than one DataFrame call."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.operators.ids import dense_ids


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate tables by position, keeping duplicates."""
    return reduce(DataFrame.union, frames)


def group_flatten(df: DataFrame, key: str | Column | None = None) -> DataFrame:
    """Group rows and unnest the groups again: the multiset of rows is unchanged.

    With no key (a constant group) the rows are returned as they are: gathering a whole
    table into one group would funnel it through one task for no change in result.
    With a key column the rows of each group are co-located in one partition (a hash
    shuffle on the key) without being collected into arrays.
    """
    if key is None:
        return df
    return df.repartition(key)


def ordered_positions(df: DataFrame, order_by: Sequence[Column], position_col: str = "position", *,
                      stage_path: str | None = None) -> DataFrame:
    """Sort globally and number rows 1..N in that order, computed in parallel."""
    return dense_ids(df, order_by, position_col, stage_path=stage_path)
