"""Bronze layer: unfiltered raw exports stored as strings, with an ingestion timestamp."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.cleaning import empty_text_to_null

LEARNERS = "learners"
COURSES = "courses"
ENROLMENTS = "enrolment_activity"
INSTRUCTORS = "instructors"
BRONZE_TABLES = (LEARNERS, COURSES, ENROLMENTS)


def to_bronze(df: DataFrame, ingested_at: datetime | None = None) -> DataFrame:
    """Convert empty strings to null and add `ingested_at` (default: write or batch start time)."""
    timestamp = F.current_timestamp() if ingested_at is None else F.lit(ingested_at)
    return empty_text_to_null(df).withColumn("ingested_at", timestamp)
