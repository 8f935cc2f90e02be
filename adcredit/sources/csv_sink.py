"""CSV files for dashboard tools: writing a report and reading the files back as text.

Files are UTF-8 with one header line per part file, NULL as an empty field and an
empty string as ``""``, timestamps as ``yyyy-MM-dd HH:mm:ss.SSS`` (microseconds cut)
and dates as ``yyyy-MM-dd``.  Values are written unchanged: Spark's CSV writer trims
leading and trailing spaces by default, which would alter sources such as
``' yandex'``, so trimming is turned off; quotes are escaped by doubling them
(RFC 4180).  Each export writes a folder of part files in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_COMMON = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSS",
    "dateFormat": "yyyy-MM-dd",
}

WRITE_OPTIONS = {**_COMMON, "nullValue": "", "emptyValue": '""'}

# On read an unquoted empty field is NULL and a quoted one ("") the empty string:
# the parser reports the former as nullValue, so nullValue must differ from "".
READ_OPTIONS = {**_COMMON, "nullValue": "\u0000", "emptyValue": "", "multiLine": "true"}


def write_csv(df: DataFrame, target: str) -> str:
    """Writes ``df`` as a new folder of UTF-8 CSV part files with a header."""
    df.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(target)
    return target


def read_csv_as_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Reads an exported folder back with every column as text (no type inference)."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
