"""Generate small raw tables with blanks, ties, skewed keys, duplicates and malformed values.

All names, addresses and invalid values are synthetic test data.
"""

import random
from datetime import date, timedelta
from decimal import Decimal

from tallyworks.sources.schemas import RAW_SCHEMAS, TEXT

BLANKS = [None, ""]
TEXTS = [
    *BLANKS,
    " ",
    "NA",
    "n/a",
    "Unknown",
    " pad ",
    'say "hi", ok',
    "a\\",
    "a\nb",
    "Ünï 语",
]
EMAILS = [
    *BLANKS,
    "a@b",
    "ab",
    "a@",
    "a@@b",
    "a@b@",
    "@b",
    "a@b@c",
    "a@ ",
    "a@\n",
    "a@b@@c",
]
NAMES = [
    *BLANKS,
    " \t",
    " V-NECK 4k ",
    "v-neck 4K",
    "\to'clock_blue\xa0",
    "CAFÉ  müsli",
    "a语b",
]
EDGE_CASE_ORDER_DATES = [
    *BLANKS,
    "pending",
    "31-02-2025",
    "11-27-2024",
    "2025-3-1",
    "2025-03-01T10:00:00",
    "2025-03-01 25:00:00",
    "2025-03-09 02:30:00",
    "\t01-03-2025 ",
    "2025-01-28 23:59:59",
    "2025-01-29",
    "2025-03-31 23:59:59\n",
    "2025-04-01 00:00:00",
    "2024-12-14 23:59:59",
    "15-12-2024",
    "2025-12-15 12:00:00",
    "2025-12-15 12:00:01",
    "01-03-2027",
    "1500-03-01",
    "9000-01-01 00:00:01",
]
EDGE_CASE_DATES = [
    *BLANKS,
    "n/a",
    "2024-02-31",
    "2024",
    "17/05/2024",
    " 1500-05-01 ",
    "2024-05-01\n",
]
INTEGER_STRINGS = [
    *BLANKS,
    "1",
    "2",
    "3",
    " 2 ",
    "+1",
    "-4",
    "007",
    "2.0",
    "45%",
    "2147483648",
    " ",
]
SCORES = [
    *BLANKS,
    "60",
    "59.995",
    "59.994",
    " 71.5 ",
    "71,5",
    "7250",
    "999.995",
    "1e1",
    "-0.005",
]
PRICES = [None, 0.0, -0.0, float("nan"), 12.5, 1000.0, 1000.25]


def messy_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every raw table, with a third of each fact table skewed to one key.

    Each shop table has a row with an empty-string ID, and one customer has the ID `UNKNOWN`.
    """
    generator = _MessyDataGenerator(seed)
    tables = {
        **generator.shop(),
        **generator.learning(),
        **generator.catalog(),
        **generator.stores(),
    }
    for name in ("shop_customers", "shop_products", "shop_orders", "shop_order_items"):
        tables[name][2][RAW_SCHEMAS[name].names[0]] = ""
    tables["shop_orders"][2]["order_date"] = "2025-03-14"
    tables["shop_customers"][3].update(
        customer_id="UNKNOWN", registration_date=date(2025, 3, 9)
    )
    tables["shop_orders"][0].update(
        customer_id="UNKNOWN", order_date="2025-03-20", status="PLACED"
    )
    return tables


class _MessyDataGenerator(random.Random):
    def rows(self, count: int, key: str, prefix: str | None, **columns) -> list[dict]:
        """Generate rows with sequential keys. Each column is a list of choices or a callable."""
        return [
            {
                key: i if prefix is None else f"{prefix}{i}",
                **{
                    name: source() if callable(source) else self.choice(source)
                    for name, source in columns.items()
                },
            }
            for i in range(count)
        ]

    def links(self, prefix: str, count: int) -> list:
        """Return foreign key values to sample from, including a hot key, blanks and orphans."""
        parent_ids = [f"{prefix}{i}" for i in range(count - 1)]
        return [
            *parent_ids,
            *[f"{prefix}0"] * (count // 2),
            *BLANKS,
            f"{prefix}x",
            f"{prefix}1 ",
        ]

    def day(self, start_date: date, num_days: int) -> date:
        return start_date + timedelta(days=self.randrange(num_days))

    def order_date(self) -> str | None:
        if self.random() < 0.3:
            return self.choice(EDGE_CASE_ORDER_DATES)
        day = self.day(self.choice([date(2024, 1, 20), date(2025, 1, 20)]), 80)
        return f"{day} {self.choice(['00:00:00', '01:12:00', '17:45:09'])}"

    def course_day(self) -> str | None:
        return (
            self.choice(EDGE_CASE_DATES)
            if self.random() < 0.3
            else str(self.day(date(2024, 9, 5), 40))
        )

    def shop(self) -> dict:
        amounts = [None, *map(Decimal, ["0", "0.05", "19.99", "2500", "2500", "5000"])]
        return {
            "shop_customers": self.rows(
                60,
                "customer_id",
                "C",
                customer_name=TEXTS,
                email=EMAILS,
                registration_date=[
                    None,
                    date(2024, 1, 31),
                    date(2024, 12, 1),
                    date(2025, 3, 9),
                ],
                customer_type=[*BLANKS, "VIP"],
            ),
            "shop_products": self.rows(
                25,
                "product_id",
                "P",
                product_name=NAMES,
                category=[*BLANKS, "Home", "Home", "home", "Books"],
                subcategory=TEXTS,
                cost_price=amounts,
            ),
            "shop_orders": self.rows(
                260,
                "order_id",
                "O",
                customer_id=[*self.links("C", 60), "UNKNOWN"],
                order_date=self.order_date,
                status=[
                    *BLANKS,
                    "DELIVERED",
                    "DELIVERED ",
                    "CANCELLED",
                    "cancelled",
                    "PLACED",
                ],
                region_code=[*BLANKS, "US-E", "EU-W"],
            ),
            "shop_order_items": self.rows(
                1000,
                "item_id",
                "I",
                order_id=self.links("O", 260),
                product_id=self.links("P", 25),
                quantity=[None, 0, -3, -1, 1, 1, 2, 2],
                unit_price=amounts,
                discount_percent=[
                    None,
                    *map(Decimal, ["0", "0", "50", "100", "-0.01", "100.01"]),
                ],
            ),
        }

    def learning(self) -> dict:
        enrolments = self.rows(
            400,
            "enrolment_id",
            "E",
            learner_id=self.links("L", 20),
            course_id=self.links("K", 30),
            enrol_date=self.course_day,
            expected_completion_date=self.course_day,
            actual_completion_date=self.course_day,
            status=[
                *BLANKS,
                *["Completed"] * 4,
                "Dropped",
                "In Progress",
                "Not Started",
                "Paused",
            ],
            progress_pct=INTEGER_STRINGS,
            last_activity_date=self.course_day,
            assessment_score=SCORES,
            attempts=INTEGER_STRINGS,
            feedback_rating=INTEGER_STRINGS,
            certificate_issued=TEXTS,
        )
        near_duplicates = [
            {**self.choice(enrolments), column: self.choice(enrolments)[column]}
            for column in RAW_SCHEMAS["enrolment_activity"].names * 10
        ]
        hot_key_rows = [{**row, "enrolment_id": "E0"} for row in enrolments[:250]]
        return {
            "enrolment_activity": self.sample(
                enrolments + near_duplicates + hot_key_rows, 780
            ),
            "learners": self.rows(
                20,
                "learner_id",
                "L",
                learner_name=TEXTS,
                email=EMAILS,
                phone_number=["0012"],
                city=[*BLANKS, "Elm", "Elm", "elm", "Elm "],
                registration_date=self.course_day,
                subscription_type=[*BLANKS, "Basic", "Premium"],
            ),
            "courses": self.rows(
                30,
                "course_id",
                "K",
                course_title=TEXTS,
                category=[*BLANKS, "Music", "Music", "Finance"],
                instructor_id=self.links("T", 8),
                instructor_name=[*BLANKS, "Ash", "ash"],
                duration_hours=INTEGER_STRINGS,
                difficulty_level=[*BLANKS, "Beginner", "Advanced"],
                price_inr=[*SCORES, "1,250", "99999999.995"],
            ),
            "instructors": self.rows(
                8, "instructor_id", "T", name_lookup=["", "Ash", "Birch"]
            ),
        }

    def catalog(self) -> dict:
        schema = RAW_SCHEMAS["product_catalog"]
        text_cols = {field.name: TEXTS for field in schema if field.dataType == TEXT}
        numeric_cols = dict.fromkeys(["rating", "initial_price", "discount"], PRICES)
        listings = self.rows(
            40,
            "product_id",
            None,
            ratings_count=[None, 0, 7],
            **numeric_cols,
            **text_cols,
        )
        filled_title_rows = [
            {**row, "title": row["title"] or "Unknown"} for row in listings
        ]
        zero_ratings_rows = [{**row, "ratings_count": 0} for row in listings[:20]]
        return {
            "product_catalog": listings
            + filled_title_rows
            + zero_ratings_rows
            + [listings[0]] * 50
        }

    def stores(self) -> dict:
        accounts = self.rows(
            80,
            "user_id",
            None,
            username=TEXTS,
            full_name=TEXTS,
            email=EMAILS,
            age=[None, 17, 18, 30, 31],
            subscription=[None, "Premium", "premium"],
        )
        transactions = self.rows(
            500,
            "arrival_no",
            None,
            transaction_id=[*range(40), *[0] * 20],
            user_id=[None, *range(8)],
            transaction_date=[*BLANKS, "2025-10-01", "2025-10-02", " 2025-10-02"],
            raw_timestamp=EDGE_CASE_ORDER_DATES,
            store_id=self.links("S", 6),
            city=[None, None, None, "Elm", "Elm", "Elm", "elm", "Élm", ""],
            region=[None, "North", "West", "west"],
            product_id=[None, 1, 2, 3],
            product_category=[*BLANKS, "Electronics", "electronics"],
            base_price=[*SCORES, "1,049.00", "NaN", "1d", "Infinity"],
            price=PRICES,
            amount=[None, -5, 1000, 1001],
            status=[*BLANKS, "Completed", "completed"],
            priority=[*TEXTS, "High"],
        )
        return {
            "user_accounts": accounts + accounts[:9],
            "store_transactions": transactions,
        }
