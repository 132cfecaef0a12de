"""Reference SQL (DuckDB dialect) for the raw JSON line jobs."""

# Top-level members that must be strings or numbers when present and non-null.
_STRING_MEMBERS = ("congress", "official_title", "updated_at", "subjects_top_term", "bill_type",
                   "number", "introduced_at", "status", "status_at")
_SCALAR = "('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'NULL')"


def _list_of(member: str, kinds: str) -> str:
    return (f"coalesce(json_type(v, '$.{member}') = 'NULL' OR (json_type(v, '$.{member}') = 'ARRAY' AND "
            f"coalesce(list_bool_and(list_transform(json_extract(v, '$.{member}[*]'), "
            f"lambda e: json_type(e) IN {kinds})), true)), true)")


_SHAPE_OK = " AND ".join(
    [f"coalesce(json_type(v, '$.{m}') IN {_SCALAR}, true)" for m in _STRING_MEMBERS]
    + [f"coalesce(json_type(v, '$.{m}') IN ('OBJECT', 'NULL'), true)" for m in ("summary", "sponsor")]
    + [_list_of("subjects", "('VARCHAR', 'NULL')"), _list_of("cosponsors", "('OBJECT', 'NULL')")])

# The first rule each cleaned line breaks (one leading byte-order mark and surrounding
# white space removed), or ok.
BILL_JSON_VALIDATE_SQL = f"""
WITH c AS (SELECT line_id, regexp_replace(regexp_replace(line, '^' || chr(65279), ''),
                  '^[ \\t\\n\\r\\x0B\\x0C]+|[ \\t\\n\\r\\x0B\\x0C]+$', '', 'g') AS t FROM bill_json_lines),
j AS (SELECT line_id, t, CASE WHEN json_valid(t) THEN CAST(t AS JSON) END AS v FROM c)
SELECT line_id, CASE
  WHEN t = '' THEN 'empty'
  WHEN v IS NULL THEN 'not_json'
  WHEN json_type(v) <> 'OBJECT' THEN 'not_object'
  WHEN coalesce(json_type(v, '$.bill_id') <> 'VARCHAR' OR (v ->> '$.bill_id') = '', true) THEN 'no_bill_id'
  WHEN NOT ({_SHAPE_OK}) THEN 'bad_shape'
  ELSE 'ok' END AS reason
FROM j
"""

# Kinds whose JSON text stands in for a declared string.
_TEXT_KINDS = "('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN')"


def _text(x: str, path: str) -> str:
    return f"CASE WHEN json_type({x}, '{path}') IN {_TEXT_KINDS} THEN json_extract_string({x}, '{path}') END"


def _struct(x: str, path: str, fields: list[str]) -> str:
    inner = ", ".join(f'"{f}" := {_text(x, path + "." + f)}' for f in fields)
    return f"CASE WHEN json_type({x}, '{path}') = 'OBJECT' THEN struct_pack({inner}) END"


_TYPED_COLUMNS = ", ".join(
    [f"{_text('v', '$.' + f)} AS {f}" for f in ("bill_id", "congress", "official_title", "updated_at",
                                                 "subjects_top_term")]
    + [f"{_struct('v', '$.summary', ['text', 'as', 'date'])} AS summary",
       f"{_struct('v', '$.sponsor', ['title', 'thomas_id', 'name', 'state', 'type', 'district'])} AS sponsor",
       "CASE WHEN json_type(v, '$.subjects') = 'ARRAY' THEN list_transform(json_extract(v, '$.subjects[*]'), "
       f"lambda e: {_text('e', '$')}) END AS subjects",
       "CASE WHEN json_type(v, '$.cosponsors') = 'ARRAY' THEN list_transform(json_extract(v, '$.cosponsors[*]'), "
       f"lambda e: {_struct('e', '$', ['name', 'state', 'district'])}) END AS cosponsors"]
    + [f"{_text('v', '$.' + f)} AS {f}" for f in ("bill_type", "number", "introduced_at", "status", "status_at")])

_PARSED = ("WITH c AS (SELECT line_id, regexp_replace(regexp_replace(line, '^' || chr(65279), ''), "
           "'^[ \\t\\n\\r\\x0B\\x0C]+|[ \\t\\n\\r\\x0B\\x0C]+$', '', 'g') AS t FROM bill_json_lines), "
           "j AS (SELECT line_id, CASE WHEN json_valid(t) THEN CAST(t AS JSON) END AS v FROM c)")

# Lines that are one JSON object, read into the 14 declared fields.
JSON_SCAN_TYPED_SQL = _PARSED + " SELECT line_id, " + _TYPED_COLUMNS + " FROM j WHERE json_type(v) = 'OBJECT'"

# Typed rows of the lines the validator accepts.
BILL_JSON_INGEST_SQL = (
    "WITH typed AS (" + JSON_SCAN_TYPED_SQL + "), verdicts AS (" + BILL_JSON_VALIDATE_SQL + ") "
    "SELECT typed.* FROM typed JOIN verdicts USING (line_id) WHERE verdicts.reason = 'ok'")
