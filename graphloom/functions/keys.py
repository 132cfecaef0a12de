"""Key-building expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def concat_key(name: Column | str, state: Column | str) -> Column:
    """Person key ``name + ' ' + state``; null when either part is null.

    ``F.concat`` (unlike ``concat_ws``) propagates nulls, so a missing name or state
    yields a null key.  Values are used exactly as stored: no trimming, no case change.
    """
    name = F.col(name) if isinstance(name, str) else name
    state = F.col(state) if isinstance(state, str) else state
    return F.concat(name, F.lit(" "), state)


def empty_to_null(value: Column | str) -> Column:
    """Turn the empty string into null and keep every other value unchanged."""
    value = F.col(value) if isinstance(value, str) else value
    return F.nullif(value, F.lit(""))


def is_created_key(key: Column | str) -> Column:
    """True when a node key creates a vertex: non-null and not the empty string.

    A key of spaces only, or the text ``0``, still creates a node.
    """
    key = F.col(key) if isinstance(key, str) else key
    return F.coalesce(key != F.lit(""), F.lit(False))


def folded_key(key: Column | str) -> Column:
    """The key in lower case, each run of white space one space and the ends trimmed; null if nothing is left.

    White space is what Unicode calls so, the no-break space included.  Accents,
    punctuation and Unicode form are kept.
    """
    key = F.col(key) if isinstance(key, str) else key
    return empty_to_null(F.trim(F.regexp_replace(F.lower(key), r"(?U)\s+", " ")))
