"""Raw bill JSON lines: cleaning, validation, typed and schemaless reading.

All parsing runs inside the JVM on Spark's VARIANT type, so malformed lines cost no
Python round trip.  A line is cleaned (one leading byte-order mark and surrounding white
space removed) and parsed inside a two-element array with a sentinel; the parse counts as
one JSON value only when that array has exactly its two elements, which rejects trailing
text such as ``{"a":1} junk`` that a lenient single-value parse would accept.

Repeated member names keep their last occurrence, which needs the session setting
``spark.sql.variant.allowDuplicateKeys=true``; :func:`parse_lines` sets it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.sources.bills import BILL_SCHEMA

# Sentinel closing the wrapper array; it starts with a NUL character (written escaped in
# the JSON text), which no real bill line carries.
_SENTINEL = "\u0000graphloom-end-of-line"
_SENTINEL_JSON = '"\\u0000graphloom-end-of-line"'
# A number is parsed as a string that starts with a NUL character and ``#``, so that its text
# stays as written: a parsed number would turn ``1.50`` into ``1.5``.
_NUMBER = "\u0000#"
# Everything up to the next number outside a string, then that number, where a value may stand.
_NEXT_NUMBER = (r'(?s)\G((?:[^"0-9\-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
                r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*+(?:[,\]}]|\z))')
# Kinds (as named by schema_of_variant) that count as JSON numbers.
_NUMBER_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"

# Top-level members that must be strings or numbers when present and non-null.
STRING_MEMBERS = ("congress", "official_title", "updated_at", "subjects_top_term", "bill_type",
                  "number", "introduced_at", "status", "status_at")

REASONS = ("empty", "not_json", "not_object", "no_bill_id", "bad_shape", "ok")


def clean_line(line: Column) -> Column:
    """Remove one leading byte-order mark and surrounding white space."""
    no_bom = F.regexp_replace(line, "^﻿", "")
    return F.regexp_replace(no_bom, r"^\s+|\s+$", "")


def _kind(value: Column) -> Column:
    """Kind of a variant value: STRING, BIGINT, OBJECT<...>, ARRAY<...>, VOID (JSON null),
    or null when the member is absent."""
    return F.schema_of_variant(value)


def _member(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _is_object(value: Column) -> Column:
    return F.try_variant_get(value, "$", "map<string,variant>").isNotNull()


def _as_list(value: Column) -> Column:
    return F.try_variant_get(value, "$", "array<variant>")


def _is_scalar_text(kind: Column) -> Column:
    return (kind == "STRING") | (kind == "BOOLEAN") | kind.rlike(_NUMBER_KINDS)


def _text(value: Column) -> Column:
    """A string as is; a number or boolean as its JSON text; anything else null."""
    text = F.try_variant_get(value, "$", "string")
    return F.when(_is_scalar_text(_kind(value)), F.when(text.startswith(_NUMBER), F.substring(text, len(_NUMBER) + 1, 2**31 - 1))
                  .otherwise(text))


def _is_string(value: Column) -> Column:
    """True for a JSON string, as against a number kept as text."""
    return (_kind(value) == "STRING") & ~F.try_variant_get(value, "$", "string").startswith(_NUMBER)


def _struct_of(value: Column, fields: list[str]) -> Column:
    """An object's named members as a struct of text values; null unless an object."""
    return F.when(_is_object(value),
                  F.struct(*[_text(F.variant_get(value, f"$.{f}", "variant")).alias(f) for f in fields]))


def _parsed_object() -> Column:
    """True for a line that parsed as exactly one value which is an object.

    Once the cleaned text parses as one value, it is an object exactly when it starts
    with ``{`` - a string test instead of inspecting the parsed value.
    """
    return F.col("one_value") & F.col("clean").startswith("{")


def parse_lines(lines: DataFrame, line_col: str = "line", numbers_as_text: bool = True) -> DataFrame:
    """Add ``clean`` (cleaned text), ``one_value`` and ``v`` (the parsed value or null).

    With ``numbers_as_text``, numbers in ``v`` are marked strings that only this module reads.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    cleaned = lines.withColumn("clean", clean_line(F.col(line_col)))
    text = F.regexp_replace("clean", _NEXT_NUMBER, r'$1"\\u0000#$2"') if numbers_as_text else F.col("clean")
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("\n," + _SENTINEL_JSON + "]")))
    parsed = cleaned.withColumn("_w", wrapped)
    one = (F.col("_w").isNotNull()
           & (F.array_size(_as_list(F.col("_w"))) == 2)
           & (F.try_variant_get(F.col("_w"), "$[1]", "string") == _SENTINEL))
    return (parsed.withColumn("one_value", F.coalesce(one, F.lit(False)))
            .withColumn("v", F.when(F.col("one_value"), F.variant_get(F.col("_w"), "$[0]", "variant")))
            .drop("_w"))


def verdict(v: Column, clean: Column, one_value: Column) -> Column:
    """The first rule a parsed line breaks, or ``ok`` (columns of :func:`parse_lines`)."""
    bill_id = _member(v, "bill_id")
    shape_ok = F.lit(True)
    for name in STRING_MEMBERS:
        k = _kind(_member(v, name))
        shape_ok = shape_ok & (k.isNull() | (k == "VOID") | (k == "STRING") | k.rlike(_NUMBER_KINDS))
    for name in ("summary", "sponsor"):
        m = _member(v, name)
        k = _kind(m)
        shape_ok = shape_ok & (k.isNull() | (k == "VOID") | _is_object(m))

    def list_ok(name: str, element_ok) -> Column:
        m = _member(v, name)
        k = _kind(m)
        items = _as_list(m)
        return k.isNull() | (k == "VOID") | (items.isNotNull() & F.forall(items, element_ok))

    shape_ok = shape_ok & list_ok("subjects", lambda e: e.isNull() | (_kind(e) == "VOID") | _is_string(e))
    shape_ok = shape_ok & list_ok("cosponsors", lambda e: e.isNull() | (_kind(e) == "VOID") | _is_object(e))
    bill_text = F.when(_is_string(bill_id), F.try_variant_get(bill_id, "$", "string"))
    return (F.when(clean == "", "empty")
            .when(~one_value, "not_json")
            .when(~(one_value & clean.startswith("{")), "not_object")
            .when(F.coalesce(bill_text, F.lit("")) == "", "no_bill_id")
            .when(~F.coalesce(shape_ok, F.lit(False)), "bad_shape")
            .otherwise("ok"))


def typed_fields(v: Column) -> list[Column]:
    """The 14 declared bill fields of a parsed object, in declared order.

    Strings stay as they are; numbers and booleans become their JSON text; objects or
    lists where a string is declared give null.  ``summary`` and ``sponsor`` must be
    objects, ``subjects`` and ``cosponsors`` lists, else null; inside them the same rules
    apply per member and element.
    """
    cols = []
    for f in BILL_SCHEMA.fields:
        m = _member(v, f.name)
        if f.name in ("summary", "sponsor"):
            cols.append(_struct_of(m, [s.name for s in f.dataType.fields]).alias(f.name))
        elif f.name == "subjects":
            cols.append(F.transform(_as_list(m), _text).alias(f.name))
        elif f.name == "cosponsors":
            sub = [s.name for s in f.dataType.elementType.fields]
            cols.append(F.transform(_as_list(m), lambda e: _struct_of(e, sub)).alias(f.name))
        else:
            cols.append(_text(m).alias(f.name))
    return cols


def scan_typed(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Lines that parse as one JSON object, read into the 14 declared bill fields."""
    objects = parse_lines(lines).where(_parsed_object())
    return objects.select(*keep, *typed_fields(F.col("v")))


def scan_schemaless(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Lines that parse as one JSON object, kept whole as a VARIANT ``object``."""
    objects = parse_lines(lines, numbers_as_text=False).where(_parsed_object())
    bill_id = _member(F.col("v"), "bill_id")
    return objects.select(*keep, F.when(_kind(bill_id) == "STRING",
                                        F.try_variant_get(bill_id, "$", "string")).alias("bill_id"),
                          F.col("v").alias("object"))


def validate(lines: DataFrame) -> DataFrame:
    """Every line with its ``reason``: ``ok`` or the first rule it breaks."""
    parsed = parse_lines(lines)
    return parsed.withColumn("reason", verdict(F.col("v"), F.col("clean"), F.col("one_value")))


def ingest(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> tuple[DataFrame, DataFrame]:
    """Split lines into typed accepted rows and quarantined lines with their reason.

    Both outputs come from one parse; the caller writes them (see
    :func:`graphloom.sinks.files.stage`).  Returns ``(accepted, quarantine)``.
    """
    judged = validate(lines)
    accepted = judged.where(F.col("reason") == "ok").select(*keep, *typed_fields(F.col("v")))
    quarantine = judged.where(F.col("reason") != "ok").drop("clean", "one_value", "v")
    return accepted, quarantine
