"""Key integrity checks for the raw shop and course tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators import quality
from tallyworks.sources.raw import read_raw

AUDITED_TABLES = (
    "shop_customers",
    "shop_products",
    "shop_orders",
    "shop_order_items",
    "enrolment_activity",
    "learners",
    "courses",
    "instructors",
)

# (child, parent) pairs. Orders may reference unknown customers, so that relationship is omitted.
FOREIGN_KEYS = (
    ("shop_order_items", "shop_orders"),
    ("shop_order_items", "shop_products"),
    ("enrolment_activity", "learners"),
    ("enrolment_activity", "courses"),
    ("courses", "instructors"),
)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys and orphaned foreign keys in the shop and course tables."""
    tables = {name: read_raw(spark, data_dir, name) for name in AUDITED_TABLES}
    return quality.key_violations(tables, FOREIGN_KEYS)
