"""The declared 14-field bill record and its readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 14 declared fields of a bill record.  ``subjects`` and ``cosponsors`` are lists in
# the data, so they are declared as arrays (a JSON array read under a map type is null).
BILL_DDL = (
    "bill_id STRING, congress STRING, official_title STRING, updated_at STRING, "
    "subjects_top_term STRING, "
    "summary STRUCT<text: STRING, `as`: STRING, date: STRING>, "
    "sponsor STRUCT<title: STRING, thomas_id: STRING, name: STRING, state: STRING, "
    "type: STRING, district: STRING>, "
    "subjects ARRAY<STRING>, "
    "cosponsors ARRAY<STRUCT<name: STRING, state: STRING, district: STRING>>, "
    "bill_type STRING, number STRING, introduced_at STRING, status STRING, status_at STRING"
)

def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


BILL_SCHEMA = T.StructType(
    _strings("bill_id", "congress", "official_title", "updated_at", "subjects_top_term")
    + [
        T.StructField("summary", T.StructType(_strings("text", "as", "date"))),
        T.StructField("sponsor", T.StructType(
            _strings("title", "thomas_id", "name", "state", "type", "district"))),
        T.StructField("subjects", T.ArrayType(T.StringType())),
        T.StructField("cosponsors", T.ArrayType(T.StructType(_strings("name", "state", "district")))),
    ]
    + _strings("bill_type", "number", "introduced_at", "status", "status_at")
)
BILL_COLUMNS = tuple(f.name for f in BILL_SCHEMA.fields)


def conform_bills(df: DataFrame) -> DataFrame:
    """Select the 14 declared fields, in order, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in BILL_SCHEMA.fields])


def read_bills(spark: SparkSession, path: str, fmt: str = "json", *,
               multi_line: bool = False, mode: str = "FAILFAST") -> DataFrame:
    """Read bill records with the declared schema.

    ``fmt="json"`` reads JSON Lines (or whole-file JSON with ``multi_line``) applying the
    schema on read; a malformed record fails the job by default (``mode``).  Any other
    format (``parquet``, ``orc``) is read and conformed to the same 14 fields.
    """
    if fmt == "json":
        return (spark.read.schema(BILL_SCHEMA)
                .option("multiLine", multi_line)
                .option("mode", mode)
                .json(path))
    return conform_bills(spark.read.format(fmt).load(path))


def read_bills_schemaless(spark: SparkSession, path: str, *, multi_line: bool = False) -> DataFrame:
    """Read each JSON record whole into one VARIANT column ``object``, with no schema.

    Every member is kept, including undeclared ones and members whose type drifts;
    ``bill_id`` is extracted when it is a JSON string.  A repeated member name keeps its
    last value (``spark.sql.variant.allowDuplicateKeys``).
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    df = (spark.read.option("singleVariantColumn", "object").option("multiLine", multi_line)
          .json(path))
    kind = F.schema_of_variant(F.variant_get("object", "$.bill_id", "variant"))
    return df.select(F.when(kind == "STRING", F.try_variant_get("object", "$.bill_id", "string")).alias("bill_id"),
                     "object")
