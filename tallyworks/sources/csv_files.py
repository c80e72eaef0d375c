"""Write RFC 4180 CSV and read it back.

Embedded quotes are doubled and backslashes are literal. Spark's defaults differ: they escape with a
backslash, trim whitespace on write and end a record at any line break. With the options here, all
strings round-trip unchanged. Use `csv_records` for externally produced files.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyworks.sources.tables import overwrite

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def write_csv(
    rows: DataFrame,
    path: str,
    rows_per_file: int = 1_000_000,
    compression: str = "none",
) -> int:
    """Overwrite `path` with CSV files, each with a header and small enough for one task to read.

    Nulls are written as empty fields, and empty strings as `""`. Returns the row count.
    """
    options = {
        **_CSV_OPTIONS,
        "maxRecordsPerFile": rows_per_file,
        "compression": compression,
    }
    return overwrite(rows, path, "csv", options)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, keep_empty: bool = False
) -> DataFrame:
    """Read `write_csv` output, failing fast on an invalid header, field count or value.

    Empty strings are read as null unless `keep_empty` is set.
    """
    # Spark reads `""` as null unless nullValue is overridden, so use a sentinel found in no file.
    null_value = uuid4().hex if keep_empty else ""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST")
        .csv(path, nullValue=null_value)
    )
