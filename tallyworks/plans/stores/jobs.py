"""Transaction export jobs. Each overwrites its previous output and returns the row count."""

from pyspark.sql import DataFrame

from tallyworks.plans.stores.transactions import sort_for_export
from tallyworks.session import get_shuffle_partitions
from tallyworks.sources.csv_files import write_csv
from tallyworks.sources.tables import overwrite

# Spark pads file numbers to five digits, so more files would no longer sort by name.
MAX_SORTED_FILES = 100_000


def export_csv(transactions: DataFrame, path: str, required: str = "user_id") -> int:
    """Write the records whose `required` column is not null as CSV."""
    return write_csv(transactions.filter(transactions[required].isNotNull()), path)


def export_sorted(transactions: DataFrame, path: str) -> int:
    """Write row-numbered records as Parquet, globally sorted when read in file name order."""
    exceeds_file_limit = (
        get_shuffle_partitions(transactions.sparkSession) > MAX_SORTED_FILES
    )
    sorted_df = sort_for_export(
        transactions, slices=MAX_SORTED_FILES if exceeds_file_limit else None
    )
    return overwrite(sorted_df, path, "parquet", {"maxRecordsPerFile": 0})
