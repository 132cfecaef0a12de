"""Resolving fact keys to node ids, and expanding counted rows back to repeats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup side (dictionary rows, and bytes of their keys with some for each row) shipped
# to every executor.  Both stay well under typical executor memory; larger lookups use a shuffle join.
DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 128 << 20
ROW_BYTES = 60


def domain_lookup(dictionary: DataFrame, domain_types: Sequence[str]) -> DataFrame:
    """Dictionary rows (of any type) whose key is also a key of one of ``domain_types``.

    Facts drawn from a small vocabulary - congresses, subjects, people - only ever look up
    keys of their own node types, so this is every row such a lookup can match.
    """
    keys = dictionary.where(F.col("node_type").isin(list(domain_types))).select("key_value").distinct()
    return dictionary.join(keys, "key_value", "left_semi")


def lookup_rows_bound(type_counts: dict[str, int], domain_types: Sequence[str]) -> int:
    """Upper bound on :func:`domain_lookup` rows, or bytes: a key occurs at most once per node type."""
    return len(type_counts) * sum(type_counts.get(t, 0) for t in domain_types)


def attach_nodes(facts: DataFrame, key_col: str, dictionary: DataFrame, prefix: str, *,
                 node_types: Sequence[str] | None = None,
                 broadcast: bool = False) -> DataFrame:
    """Inner-join ``facts`` to every dictionary row whose key equals ``facts[key_col]``.

    Adds ``<prefix>``, ``<prefix>_name`` and ``<prefix>_label`` (node id, key, node type).
    Matching is by key alone unless ``node_types`` restricts the dictionary rows.  A null
    key never matches.

    ``broadcast`` ships the lookup side to every executor.  Callers set it only for a
    lookup whose row count they have bounded (see :func:`lookup_rows_bound`): keys from a
    small vocabulary whose hottest value may carry a third of the facts then never land
    in one join task.  Otherwise the join shuffles and adaptive execution splits skewed
    partitions (or broadcasts a side it measures small at run time).
    """
    lookup = dictionary
    if node_types is not None:
        lookup = lookup.where(F.col("node_type").isin(list(node_types)))
    lookup = lookup.select(
        F.col("key_value").alias(f"{prefix}_name"),
        F.col("node_id").alias(prefix),
        F.col("node_type").alias(f"{prefix}_label"),
    )
    if broadcast:
        lookup = F.broadcast(lookup)
    return facts.join(lookup, facts[key_col] == lookup[f"{prefix}_name"], "inner")


def repeat_chunks(df: DataFrame, count_col: str = "n", chunk: int = 10_000) -> DataFrame:
    """Split each row's repeat count into rows of at most ``chunk`` repeats, dealt out evenly."""
    count = F.col(count_col).cast("bigint")
    return (df.where(count > 0)
            .withColumn("_start", F.explode(F.sequence(F.lit(0).cast("bigint"), count - 1, F.lit(chunk).cast("bigint"))))
            .withColumn(count_col, F.least(count - F.col("_start"), F.lit(chunk).cast("bigint")))
            .drop("_start")
            .repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))))


def _repeated(df: DataFrame, count_col: str) -> DataFrame:
    return (df.withColumn("_repeat", F.explode(F.array_repeat(F.lit(True), F.col(count_col).cast("int"))))
            .drop("_repeat", count_col))


def expand_repeats(df: DataFrame, count_col: str = "n", chunk: int = 10_000) -> DataFrame:
    """Turn each row carrying a repeat count into that many identical rows.

    A bill delivered very often has counts that grow with the square of its deliveries, so
    the counts are dealt out in chunks first and no task writes more than its share.
    """
    return _repeated(repeat_chunks(df, count_col, chunk), count_col)


def expand_stored_repeats(df: DataFrame, count_col: str = "n", chunk: int = 10_000, large: int = 16) -> DataFrame:
    """:func:`expand_repeats` for a table on storage, which can be read twice at little cost.

    Rows are repeated where they are read.  Only those with counts above ``large`` are dealt
    out, so at most one row moves for every ``large`` rows that come of it.
    """
    few = F.col(count_col) <= large
    return _repeated(df.where(few), count_col).unionByName(expand_repeats(df.where(~few), count_col, chunk))
