"""Retail store queries over a directory of raw tables. All string comparisons are exact."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.plans.stores import jobs, transactions
from tallyworks.sources.csv_files import read_csv
from tallyworks.sources.raw import read_raw
from tallyworks.sources.scratch import create_scratch_folder

TRANSACTIONS = "store_transactions"
ACCOUNTS = "user_accounts"


def store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per store after deduplicating re-sent records."""
    return transactions.store_revenue(read_raw(spark, data_dir, TRANSACTIONS))


def store_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, maximum and average price, per store and overall."""
    return transactions.price_stats(read_raw(spark, data_dir, TRANSACTIONS))


def west_category_mean_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average sale amount per product category in the West region."""
    return transactions.mean_sale_by_category(
        read_raw(spark, data_dir, TRANSACTIONS), "West"
    )


def busy_cities(spark: SparkSession, data_dir: str, above: int = 100) -> DataFrame:
    """Return cities with more than `above` records."""
    return transactions.high_volume_cities(
        read_raw(spark, data_dir, TRANSACTIONS), above
    )


def standardize_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's timestamp and price, and add the tax-inclusive price."""
    return transactions.standardize(read_raw(spark, data_dir, TRANSACTIONS))


def first_transaction_per_user_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record received for each user and day."""
    return transactions.first_per_user_day(read_raw(spark, data_dir, TRANSACTIONS))


def transactions_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five and last five records of the feed."""
    return transactions.head_and_tail(read_raw(spark, data_dir, TRANSACTIONS))


def parquet_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export records with a non-null user ID as CSV, and read them back."""
    records = read_raw(spark, data_dir, TRANSACTIONS)
    path = create_scratch_folder(spark, "transactions-csv")
    jobs.export_csv(records, path)
    return read_csv(spark, path, records.schema)


def sorted_transaction_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the records in sorted order, and read them back with their sort positions."""
    path = create_scratch_folder(spark, "transactions-sorted")
    jobs.export_sorted(read_raw(spark, data_dir, TRANSACTIONS), path)
    return spark.read.parquet(path)


def complete_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with no null or NaN values."""
    return read_raw(spark, data_dir, TRANSACTIONS).dropna()


def electronics_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product ID and price of every record in the Electronics category."""
    records = read_raw(spark, data_dir, TRANSACTIONS)
    return records.filter(F.col("product_category") == "Electronics").select(
        "product_id", "price"
    )


def large_completed_transactions(
    spark: SparkSession, data_dir: str, above: int = 1000
) -> DataFrame:
    """Return completed transactions with an amount greater than `above`."""
    records = read_raw(spark, data_dir, TRANSACTIONS)
    return records.filter(records.status == "Completed").filter(records.amount > above)


def north_or_high_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that are in the North region or have high priority."""
    records = read_raw(spark, data_dir, TRANSACTIONS)
    return records.filter((records.region == "North") | (records.priority == "High"))


def young_premium_users(
    spark: SparkSession, data_dir: str, youngest: int = 18, oldest: int = 30
) -> DataFrame:
    """Return premium subscribers within an inclusive age range."""
    accounts = read_raw(spark, data_dir, ACCOUNTS)
    premium_accounts = accounts.filter(accounts.subscription == "Premium")
    return premium_accounts.filter(premium_accounts.age.between(youngest, oldest))


def valid_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with a non-empty username and a non-null email (format not validated)."""
    accounts = read_raw(spark, data_dir, ACCOUNTS)
    return accounts.filter(accounts.email.isNotNull() & (accounts.username != ""))
