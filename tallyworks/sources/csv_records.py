"""Read externally produced CSV without silently dropping records.

Fields are comma-delimited. A field that starts with a quote extends to its closing quote, and may
contain commas, line breaks and doubled quotes. All other quotes and all backslashes are literal.
Records end in LF or CRLF, blank lines are skipped, and each file's first record is its header.

Spark's CSV parser needs a whole file in one task to support multiline fields, rewrites their line
breaks, and limits the number of fields. Files are therefore read as lines, which keeps them
splittable at any size, and lines are reassembled only where a field spans them.

As usual in Spark, files whose names start with a dot or an underscore are ignored, which is useful
for in-progress uploads.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallyworks.errors import DataQualityError
from tallyworks.functions.text import empty_to_null
from tallyworks.sources.scratch import materialize

FILE_NAME = "file_name"
MALFORMED = "malformed_record"

_IN_QUOTES_PATTERN = r'(?:[^"]++|"")*+'
_ENDS_IN_QUOTES_PATTERN = (
    rf'\A(?:(?:"{_IN_QUOTES_PATTERN}"|(?!"))[^,]*+,)*+"{_IN_QUOTES_PATTERN}\z'
)
_QUOTED_PART_PATTERN = rf'(?:"{_IN_QUOTES_PATTERN}"?+)?+'
_RECORD_PATTERN = rf"\G(?:\A\uFEFF)?((?:{_QUOTED_PART_PATTERN}[^,\n]*+,)*+{_QUOTED_PART_PATTERN}[^,\n]*+)\n?"

# Quote state at the end of a line (1 = inside quotes, 0 = outside), for each possible start state.
_QUOTE_STATE_COLUMNS = ("from_outside", "from_inside")


def read_header(spark: SparkSession, path: str, pattern: str = "*") -> list[str]:
    """Return the column names of the files at `path` matching `pattern`, or [] if none exist."""
    non_empty_lines = _read_lines(spark, path, pattern).filter(F.col("record") != "")
    first_row = non_empty_lines.select(_parse_record(F.col("record"))).first()
    return [name or "" for name in first_row[0]] if first_row else []


def read_records(
    spark: SparkSession,
    path: str,
    header: Sequence[str],
    pattern: str = "*",
    verify: bool = True,
) -> DataFrame:
    """Read the raw text of every `record` after the header, with its `FILE_NAME`.

    If `verify` is set, a header mismatch raises `DataQualityError`. A first pass checks whether
    each line is a complete record, in which case the lines are not shuffled.
    """
    lines = _read_lines(spark, path, pattern)
    is_header = F.col("record") == ",".join(header)
    if _is_one_record_per_line(lines, is_header):
        records = lines.filter(~is_header)
    else:
        records = _assemble_multiline_records(lines, header if verify else None)
    return records.filter(F.col("record") != "").select(
        _file_name().alias(FILE_NAME), "record"
    )


def stream_records(files: DataFrame, header: Sequence[str]) -> DataFrame:
    """Extract records as in `read_records`, from a stream with one whole file per row."""
    raw_records = F.transform(
        F.regexp_extract_all("value", F.lit(_RECORD_PATTERN)), _strip_trailing_cr
    )
    records = files.select(
        F.col("_metadata.file_path").alias("file"),
        F.posexplode(F.array_remove(raw_records, "")).alias("number", "record"),
    ).withColumn(FILE_NAME, _file_name())
    header_error = F.raise_error(
        F.concat(FILE_NAME, F.lit(f" lacks the header {','.join(header)}"))
    )
    is_data = F.when(F.col("number") > 0, True).when(
        _matches_header(F.col("record"), header), False
    )
    return records.filter(is_data.otherwise(header_error)).select(FILE_NAME, "record")


def split_fields(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Split records into the string columns named by `columns`, plus `FILE_NAME` and `MALFORMED`.

    Unquoted empty fields become null. A record with the wrong field count or an unclosed quote has
    its raw text stored in `MALFORMED`. Extra fields stay in the last column so that no data is
    lost. A field with text after its closing quote is kept verbatim.
    """
    record = F.col("record")
    fields = F.col("fields")
    num_columns = len(columns)
    values = [_parse_field(F.get(fields, index)) for index in range(num_columns)]
    remainder = F.array_join(F.slice(fields, num_columns, F.size(fields)), ",")
    values[-1] = F.when(F.size(fields) > num_columns, remainder).otherwise(values[-1])
    is_malformed = (F.size(fields) != num_columns) | _ends_in_quotes(
        F.element_at(fields, -1)
    )

    # The explode stops predicate pushdown from inlining the split expression into every filter.
    return records.withColumn("fields", F.explode(F.array(_fields(record)))).select(
        FILE_NAME,
        *[value.alias(name) for value, name in zip(values, columns, strict=True)],
        F.when(is_malformed, record).alias(MALFORMED),
    )


def filter_well_formed(df: DataFrame) -> DataFrame:
    """Return the rows from `split_fields` that are not flagged as malformed."""
    return df.filter(F.col(MALFORMED).isNull()).drop(MALFORMED)


def rejected(df: DataFrame) -> DataFrame:
    """Return malformed `split_fields` rows: `FILE_NAME`, `first_field`, `field_count`, `record`."""
    fields = _fields(F.col(MALFORMED))
    return df.filter(F.col(MALFORMED).isNotNull()).select(
        FILE_NAME,
        _parse_field(fields[0]).alias("first_field"),
        F.size(fields).alias("field_count"),
        F.col(MALFORMED).alias("record"),
    )


def _read_lines(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Read each `line` with its `file`, `block` offset and text without a trailing CR (`record`)."""
    return spark.read.text(path, lineSep="\n", pathGlobFilter=pattern).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
        _strip_trailing_cr(F.col("value")).alias("record"),
    )


def _is_one_record_per_line(lines: DataFrame, is_header: Column) -> bool:
    """Return whether no line ends inside quotes and each file's only header is its first line."""
    first_block_position = F.when(F.col("block") == 0, F.col("number"))
    is_line_delimited = (
        ~F.bool_or(_ends_in_quotes(F.col("line")))
        & (F.count_if(is_header) == 1)
        & (
            F.min(F.when(is_header, first_block_position))
            == F.min(first_block_position)
        )
    )
    return (
        lines.filter(F.col("record") != "")
        .withColumn("number", F.monotonically_increasing_id())
        .groupBy("file")
        .agg(is_line_delimited.eqNullSafe(True).alias("plain"))
        .filter(~F.col("plain"))
        .isEmpty()
    )


def _assemble_multiline_records(
    lines: DataFrame, header: Sequence[str] | None
) -> DataFrame:
    """Reassemble records whose fields may span lines and file blocks, excluding headers.

    It is not known up front whether a block starts inside quotes, so both cases are computed. A
    prefix scan over one row per block then resolves the actual start state.
    """
    position = F.struct("block", "number")
    block_window = Window.partitionBy("file", "block").orderBy("number")
    lines = lines.withColumn("number", F.monotonically_increasing_id()).withColumns(
        {
            state_col: _ends_in_quotes(F.concat(F.lit('"' * start_state), "line")).cast(
                "int"
            )
            for start_state, state_col in enumerate(_QUOTE_STATE_COLUMNS)
        }
    )
    record_starts = [
        F.max(
            F.when(F.lag(state_col, 1, start_state).over(block_window) == 0, position)
        ).over(block_window)
        for start_state, state_col in enumerate(_QUOTE_STATE_COLUMNS)
    ]
    lines = _accumulate_quote_states(lines, block_window).withColumn(
        "starts", F.array(*record_starts)
    )
    lines = materialize(lines.drop("record"), "lines")

    file_window = Window.partitionBy("file").orderBy("block")
    text = _strip_trailing_cr(F.col("line"))
    blocks = lines.groupBy("file", "block").agg(
        *[
            F.max_by(name, "number").alias(name)
            for name in (*_QUOTE_STATE_COLUMNS, "starts")
        ],
        F.min(
            F.when(text != "", F.struct(position.alias("place"), text.alias("text")))
        ).alias("top"),
    )
    blocks = _accumulate_quote_states(blocks, file_window).withColumn(
        "state", F.lag(_QUOTE_STATE_COLUMNS[0], 1, 0).over(file_window)
    )
    record_start = F.col("starts")[F.col("state")]
    blocks = blocks.select(
        "file",
        "block",
        "state",
        F.max(record_start)
        .over(file_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("open"),
        F.min("top").over(file_window).alias("top"),
    )
    blocks = materialize(blocks, "blocks")
    if header is not None:
        header_mismatches = blocks.filter(
            F.col("top").isNotNull() & ~_matches_header(F.col("top.text"), header)
        )
        for file, actual_header in header_mismatches.select("file", "top.text").take(1):
            raise DataQualityError(
                f"{file} has the header {actual_header}, not {','.join(header)}"
            )

    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "number", "line")))
    return (
        lines.join(blocks, ["file", "block"])
        .withColumn("start", F.coalesce(record_start, "open"))
        .filter(F.col("start") != F.col("top.place"))
        .groupBy("file", "start")
        .agg(F.array_join(sorted_lines["line"], "\n").alias("record"))
        .withColumn("record", _strip_trailing_cr(F.col("record")))
    )


def _accumulate_quote_states(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace `_QUOTE_STATE_COLUMNS` with the window's cumulative states through the current row.

    Each row preserves, toggles or resets the state, so only toggles since the last reset matter.
    """
    from_outside, from_inside = map(F.col, _QUOTE_STATE_COLUMNS)
    toggle_count = F.sum((from_outside > from_inside).cast("int")).over(window)
    last_reset = F.last(
        F.when(from_outside == from_inside, from_outside + F.col("swaps")), True
    ).over(window)
    return df.withColumn("swaps", toggle_count).withColumns(
        {
            state_col: (
                (F.coalesce(last_reset, F.lit(start_state)) + F.col("swaps")) % 2
            ).cast("int")
            for start_state, state_col in enumerate(_QUOTE_STATE_COLUMNS)
        }
    )


def _ends_in_quotes(text: Column) -> Column:
    return text.contains('"') & text.rlike(_ENDS_IN_QUOTES_PATTERN)


def _strip_trailing_cr(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _fields(record: Column) -> Column:
    """Split a record into raw fields, preserving their quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_QUOTED_PART_PATTERN}[^,]*+)")
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def _parse_field(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.rlike(rf'\A"{_IN_QUOTES_PATTERN}"\z')
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(is_quoted, unquoted).otherwise(empty_to_null(field))


def _parse_record(record: Column) -> Column:
    return F.transform(_fields(record), _parse_field)


def _matches_header(record: Column, header: Sequence[str]) -> Column:
    """Return whether a record's fields match `header`, ignoring case."""
    return _parse_record(F.lower(record)) == F.lit(
        [name.lower() or None for name in header]
    )


def _file_name() -> Column:
    """Return the decoded file name. Spark percent-encodes paths but leaves plus signs unescaped."""
    name = F.substring_index("file", "/", -1)
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
