"""Schema inference for a CSV file, or for a directory of `.csv` files that share a header.

Column names come from the header, and types from every well-formed record in every file. With
Spark's built-in inference, one record with shifted fields could turn numeric columns into strings.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, TimestampNTZType

from tallyworks.errors import MissingTableError
from tallyworks.functions.parsing import (
    NUMBER_PATTERN,
    INTEGER_PATTERN,
    has_shape,
    parse_field,
)
from tallyworks.functions.text import quoted_col
from tallyworks.operators.cleaning import empty_text_to_null
from tallyworks.sources import csv_records, files
from tallyworks.sources.literal import create_literal_df
from tallyworks.sources.schemas import BIGINT, DATE, DOUBLE, TEXT
from tallyworks.sources.scratch import materialize
from tallyworks.sources.tables import Warehouse

# Each column gets the first kind that matches all its values, falling back to text.
TYPES_BY_KIND = {
    "boolean": BooleanType(),
    "integer": BIGINT,
    "fractional": DOUBLE,
    "date": DATE,
    "timestamp": TimestampNTZType(),
}

_REPORT_SCHEMA = "column_name string, column_position int, inferred_kind string, non_null_count bigint"


def infer_columns(spark: SparkSession, path: str) -> DataFrame:
    """Report each column's name, position, inferred kind and non-null count.

    The kind is `integer` (regardless of magnitude), `fractional` or `text`.
    """
    header = csv_records.read_header(spark, path, _get_glob_pattern(spark, path))
    if not header:
        return create_literal_df(spark, [], _REPORT_SCHEMA)
    patterns = {"integer": INTEGER_PATTERN, "fractional": NUMBER_PATTERN}
    return _infer_kinds(
        _extract_values(_read_split_records(spark, path, header)), patterns, has_shape
    ).select(
        F.get(F.lit(header), "index").alias("column_name"),
        (F.col("index") + 1).alias("column_position"),
        F.col("kind").alias("inferred_kind"),
        "non_null_count",
    )


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read well-formed records as their inferred `TYPES_BY_KIND`. Empty strings become null."""
    return _read_with_inferred_schema(spark, path)[0]


def load_inferred(path: str, warehouse: Warehouse, name: str) -> dict[str, int]:
    """Overwrite `inferred/NAME` with the typed records and `rejected/NAME` with malformed ones."""
    tables = zip(
        ("inferred", "rejected"),
        _read_with_inferred_schema(warehouse.spark, path),
        strict=True,
    )
    return {layer: warehouse.table(layer, name).replace(df) for layer, df in tables}


def describe_inferred(df: DataFrame) -> DataFrame:
    """Profile each column: kind, non-null count, and true count or time range where applicable."""
    kinds_by_type = {data_type: kind for kind, data_type in TYPES_BY_KIND.items()}

    def summarize_column(name: str, kind: str) -> Column:
        value = quoted_col(name)
        timestamp = (value if kind in ("date", "timestamp") else F.lit(None)).cast(
            "timestamp_ntz"
        )
        true_count = (
            F.count_if(value) if kind == "boolean" else F.lit(None).cast("bigint")
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(kind).alias("inferred_kind"),
            F.count(value).alias("non_null_count"),
            true_count.alias("true_count"),
            F.min(timestamp).alias("earliest"),
            F.max(timestamp).alias("latest"),
        )

    summaries = [
        summarize_column(field.name, kinds_by_type.get(field.dataType, "text"))
        for field in df.schema
    ]
    return df.agg(F.array(*summaries).alias("columns")).select(F.inline("columns"))


def _read_with_inferred_schema(
    spark: SparkSession, path: str
) -> tuple[DataFrame, DataFrame]:
    header = csv_records.read_header(spark, path, _get_glob_pattern(spark, path))
    if not header:
        raise MissingTableError(f"{path} holds no CSV file with a header")
    records = materialize(_read_split_records(spark, path, header), "records")
    values = _extract_values(records)
    kinds = _infer_kinds(
        values,
        TYPES_BY_KIND,
        lambda text, data_type: parse_field(text, data_type).isNotNull(),
    )
    types = {
        row["index"]: TYPES_BY_KIND.get(row["kind"], TEXT)
        for row in kinds.take(len(header))
    }
    typed_columns = [
        parse_field(values[index], types[index]).alias(name)
        for index, name in enumerate(header)
    ]
    return values.select(typed_columns), csv_records.rejected(records)


def _get_glob_pattern(spark: SparkSession, path: str) -> str:
    return "*" if files.is_file(spark, path) else "*.csv"


def _read_split_records(spark: SparkSession, path: str, header: list[str]) -> DataFrame:
    records = csv_records.read_records(
        spark, path, header, _get_glob_pattern(spark, path)
    )
    return csv_records.split_fields(
        records, [f"field_{index}" for index in range(len(header))]
    )


def _extract_values(records: DataFrame) -> DataFrame:
    return empty_text_to_null(
        csv_records.filter_well_formed(records).drop(csv_records.FILE_NAME)
    )


def _infer_kinds(
    values: DataFrame, kinds: Mapping, matches: Callable[[Column, object], Column]
) -> DataFrame:
    """Return each column's `index`, first `kind` matching all its values, and `non_null_count`."""

    def summarize_column(text: Column) -> Column:
        match_bits = [
            matches(text, kind).cast("int") * 2**bit
            for bit, kind in enumerate(kinds.values())
        ]
        match_mask = F.bit_and(F.when(text.isNotNull(), sum(match_bits)))
        candidates = [
            F.when(F.bit_get(match_mask, F.lit(bit)) == 1, name)
            for bit, name in enumerate(kinds)
        ]
        kind = F.coalesce(*candidates, F.lit("text"))
        return F.struct(kind.alias("kind"), F.count(text).alias("non_null_count"))

    return (
        values.agg(
            F.array(*[summarize_column(F.col(name)) for name in values.columns]).alias(
                "summaries"
            )
        )
        .select(F.posexplode("summaries").alias("index", "summary"))
        .select("index", "summary.*")
    )
