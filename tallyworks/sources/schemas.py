"""Declared schemas of the raw tables. The first column of each is the record identifier."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
MONEY = DecimalType(12, 2)
PERCENT = DecimalType(5, 2)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def text_schema(*names: str) -> StructType:
    """Build a schema in which every column is a string."""
    return build_schema(**dict.fromkeys(names, TEXT))


def override_types(schema: StructType, **overrides: DataType) -> StructType:
    """Return a copy of `schema` with the given column types overridden."""
    return build_schema(
        **{field.name: overrides.get(field.name, field.dataType) for field in schema}
    )


RAW_SCHEMAS = {
    "shop_customers": build_schema(
        customer_id=TEXT,
        customer_name=TEXT,
        email=TEXT,
        registration_date=DATE,
        customer_type=TEXT,
    ),
    "shop_products": build_schema(
        product_id=TEXT,
        product_name=TEXT,
        category=TEXT,
        subcategory=TEXT,
        cost_price=MONEY,
    ),
    "shop_orders": text_schema(
        "order_id", "customer_id", "order_date", "status", "region_code"
    ),
    "shop_order_items": build_schema(
        item_id=TEXT,
        order_id=TEXT,
        product_id=TEXT,
        quantity=INT,
        unit_price=MONEY,
        discount_percent=PERCENT,
    ),
    "learners": text_schema(
        "learner_id",
        "learner_name",
        "email",
        "phone_number",
        "city",
        "registration_date",
        "subscription_type",
    ),
    "courses": text_schema(
        "course_id",
        "course_title",
        "category",
        "instructor_id",
        "instructor_name",
        "duration_hours",
        "difficulty_level",
        "price_inr",
    ),
    "instructors": text_schema("instructor_id", "name_lookup"),
    "enrolment_activity": text_schema(
        "enrolment_id",
        "learner_id",
        "course_id",
        "enrol_date",
        "expected_completion_date",
        "actual_completion_date",
        "status",
        "progress_pct",
        "last_activity_date",
        "assessment_score",
        "attempts",
        "feedback_rating",
        "certificate_issued",
    ),
    "product_catalog": build_schema(
        product_id=BIGINT,
        title=TEXT,
        product_description=TEXT,
        rating=DOUBLE,
        ratings_count=INT,
        initial_price=DOUBLE,
        discount=DOUBLE,
        final_price=TEXT,
        currency=TEXT,
        images=TEXT,
        delivery_options=TEXT,
        product_details=TEXT,
        breadcrumbs=TEXT,
        product_specifications=TEXT,
        amount_of_stars=TEXT,
        what_customers_said=TEXT,
        seller_name=TEXT,
        sizes=TEXT,
        videos=TEXT,
        seller_information=TEXT,
        variations=TEXT,
        best_offer=TEXT,
        more_offers=TEXT,
        category=TEXT,
    ),
    "user_accounts": build_schema(
        user_id=BIGINT,
        username=TEXT,
        full_name=TEXT,
        email=TEXT,
        age=INT,
        subscription=TEXT,
    ),
    "store_transactions": build_schema(
        arrival_no=BIGINT,
        transaction_id=BIGINT,
        user_id=BIGINT,
        transaction_date=TEXT,
        raw_timestamp=TEXT,
        store_id=TEXT,
        city=TEXT,
        region=TEXT,
        product_id=BIGINT,
        product_category=TEXT,
        base_price=TEXT,
        price=DOUBLE,
        amount=BIGINT,
        status=TEXT,
        priority=TEXT,
    ),
}
