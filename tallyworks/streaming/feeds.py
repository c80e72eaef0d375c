"""Streaming file sources for the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyworks.session import tune_joins
from tallyworks.sources.csv_records import split_fields, stream_records
from tallyworks.sources.raw import cast_columns
from tallyworks.sources.schemas import RAW_SCHEMAS


def read_feed(
    spark: SparkSession,
    folder: str,
    table_name: str,
    file_format: str = "csv",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files arriving in a folder, using the declared schema of `table_name`.

    CSV feeds add the columns `FILE_NAME` and `MALFORMED`, which are null unless the record has the
    wrong field count. Unparseable numbers become null. A task loads a whole CSV file into memory,
    so deliver files of a few tens of megabytes rather than one huge file.
    """
    tune_joins(spark)
    schema = RAW_SCHEMAS[table_name]
    reader = spark.readStream
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_format != "csv":
        return reader.load(folder, file_format, schema)
    records_df = stream_records(reader.text(folder, wholetext=True), schema.names)
    return split_fields(records_df, schema.names).select(cast_columns(schema))


def run_stream(writer: DataStreamWriter, interval: str | None = None) -> None:
    """Process available data and stop, or keep running at a trigger `interval` like `5 minutes`."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer.trigger(**trigger).start().awaitTermination()
