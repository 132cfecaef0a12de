"""A plain-Python model of bill line validation and typed reading, for differential tests."""

from __future__ import annotations

import json

STRING_MEMBERS = ("congress", "official_title", "updated_at", "subjects_top_term", "bill_type",
                  "number", "introduced_at", "status", "status_at")
FIELDS = ("bill_id", "congress", "official_title", "updated_at", "subjects_top_term", "summary", "sponsor",
          "subjects", "cosponsors", "bill_type", "number", "introduced_at", "status", "status_at")
SUMMARY = ("text", "as", "date")
SPONSOR = ("title", "thomas_id", "name", "state", "type", "district")
COSPONSOR = ("name", "state", "district")


class Number(str):
    """A JSON number as its text."""


def _is_string(x) -> bool:
    return isinstance(x, str) and not isinstance(x, Number)


def clean(line: str) -> str:
    if line.startswith("﻿"):
        line = line[1:]
    return line.strip(" \t\n\r\x0b\x0c")


def _reject_constant(name):
    raise ValueError(name)


def parse(line: str):
    """(ok, value): ok when the cleaned line is exactly one JSON value."""
    try:
        return True, json.loads(clean(line), parse_constant=_reject_constant, parse_int=Number, parse_float=Number)
    except ValueError:
        return False, None


def verdict(line: str) -> str:
    c = clean(line)
    if c == "":
        return "empty"
    ok, v = parse(line)
    if not ok:
        return "not_json"
    if not isinstance(v, dict):
        return "not_object"
    b = v.get("bill_id")
    if not _is_string(b) or b == "":
        return "no_bill_id"
    for m in STRING_MEMBERS:
        x = v.get(m)
        if x is not None and not isinstance(x, str):
            return "bad_shape"
    for m in ("summary", "sponsor"):
        x = v.get(m)
        if x is not None and not isinstance(x, dict):
            return "bad_shape"
    s = v.get("subjects")
    if s is not None and not (isinstance(s, list) and all(e is None or _is_string(e) for e in s)):
        return "bad_shape"
    s = v.get("cosponsors")
    if s is not None and not (isinstance(s, list) and all(e is None or isinstance(e, dict) for e in s)):
        return "bad_shape"
    return "ok"


def text(x):
    if isinstance(x, str):
        return str(x)
    if isinstance(x, bool):
        return "true" if x else "false"
    return None


def _struct(x, names):
    if not isinstance(x, dict):
        return None
    return tuple(text(x.get(n)) for n in names)


def typed(v: dict) -> tuple:
    out = []
    for f in FIELDS:
        x = v.get(f)
        if f == "summary":
            out.append(_struct(x, SUMMARY))
        elif f == "sponsor":
            out.append(_struct(x, SPONSOR))
        elif f == "subjects":
            out.append(tuple(text(e) for e in x) if isinstance(x, list) else None)
        elif f == "cosponsors":
            out.append(tuple(_struct(e, COSPONSOR) for e in x) if isinstance(x, list) else None)
        else:
            out.append(text(x))
    return tuple(out)
