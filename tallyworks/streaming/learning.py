"""Streaming learning jobs: bronze enrolment ingestion and course completion metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyworks.functions.arithmetic import percentage
from tallyworks.operators.cleaning import empty_text_to_null
from tallyworks.plans.learning import gold, silver
from tallyworks.plans.learning.bronze import to_bronze
from tallyworks.sources.csv_records import FILE_NAME, MALFORMED, rejected
from tallyworks.sources.tables import Warehouse
from tallyworks.streaming.sinks import (
    TieredHistory,
    materialize_for_batch,
    maintain_live_table,
    get_live_table,
)

BRONZE_ENROLMENTS = "bronze_enrolments"
COURSE_COMPLETION = "course_completion"

_COUNT_COLUMNS = ("total_enrolled", "total_completed", "total_dropped")


def append_bronze_enrolments(
    enrolments_df: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Append every incoming row to a bronze table with its batch timestamp."""
    return (
        to_bronze(enrolments_df)
        .writeStream.format(warehouse.file_format)
        .option("path", warehouse.path("logs", BRONZE_ENROLMENTS))
        .option("checkpointLocation", warehouse.path("checkpoints", BRONZE_ENROLMENTS))
    )


def read_bronze_enrolments(warehouse: Warehouse) -> DataFrame:
    """Read the rows committed by `append_bronze_enrolments`, including malformed ones."""
    return _read_bronze_log(warehouse).drop(FILE_NAME, MALFORMED)


def read_rejected_enrolments(warehouse: Warehouse) -> DataFrame:
    """Read the file name and raw text of bronze CSV records with the wrong field count."""
    return rejected(_read_bronze_log(warehouse))


def track_course_completion(
    enrolments_df: DataFrame, courses_df: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Incrementally deduplicate enrolments and update the completion metrics of each course.

    Each batch stores only rows that add an enrolment or supersede its current row. Each upsert
    increments the counts of its course and decrements those of the row it replaces.
    """
    history = _get_enrolment_history(warehouse)
    titles_df = empty_text_to_null(courses_df.select("course_id", "course_title"))
    completion_rate = percentage(F.col("total_completed"), F.col("total_enrolled"))

    def merge_batch(
        batch_df: DataFrame, batch_id: int, current_df: DataFrame | None
    ) -> DataFrame:
        ids_df = empty_text_to_null(batch_df.select("enrolment_id"))
        history_df = (
            None if current_df is None else history.read(batch_id, around=ids_df)
        )
        upserts_df = materialize_for_batch(
            silver.find_upserts(batch_df, history_df), warehouse, "winners"
        )
        history.append(upserts_df.drop("replaced"), batch_id)
        counts_df = _compute_count_deltas(upserts_df)
        if current_df is not None:
            counts_df = counts_df.unionByName(current_df.select(counts_df.columns))
        return (
            counts_df.groupBy("course_id")
            .agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])
            .filter(F.col("total_enrolled") > 0)
            .join(titles_df, "course_id", "left")
            .select(
                "course_id",
                "course_title",
                *_COUNT_COLUMNS,
                completion_rate.alias("completion_rate_pct")
            )
            .withColumn(
                "completion_flag", gold.completion_flag(F.col("completion_rate_pct"))
            )
        )

    return maintain_live_table(enrolments_df, warehouse, COURSE_COMPLETION, merge_batch)


def read_deduplicated_enrolments(warehouse: Warehouse) -> DataFrame:
    """Read one typed row per enrolment ID from the history kept by `track_course_completion`."""
    batch_count = get_live_table(warehouse, COURSE_COMPLETION).version() + 1
    return silver.deduplicate_by_id(_get_enrolment_history(warehouse).read(batch_count))


def _get_enrolment_history(warehouse: Warehouse) -> TieredHistory:
    return TieredHistory(warehouse, "winning_enrolments", key="enrolment_id")


def _read_bronze_log(warehouse: Warehouse) -> DataFrame:
    return warehouse.spark.read.format(warehouse.file_format).load(
        warehouse.path("logs", BRONZE_ENROLMENTS)
    )


def _compute_count_deltas(upserts_df: DataFrame) -> DataFrame:
    additions_df = upserts_df.select("course_id", "status", F.lit(1).alias("change"))
    retractions_df = upserts_df.filter(F.col("replaced").isNotNull()).select(
        "replaced.course_id", "replaced.status", F.lit(-1).alias("change")
    )
    delta = F.col("change")
    return additions_df.unionByName(retractions_df).select(
        "course_id",
        delta.alias("total_enrolled"),
        F.when(gold.is_completed(), delta).otherwise(0).alias("total_completed"),
        F.when(gold.is_dropped(), delta).otherwise(0).alias("total_dropped"),
    )
