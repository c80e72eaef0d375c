"""Tests for sketch error bounds and model performance on held-out data."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from functools import partial
from itertools import islice, permutations

import pytest
from pyspark.sql import functions as F

from tallyworks.plans.commerce import customers, lapse, recommendations, trends
from tallyworks.plans.commerce.shop import ORDERS, RawShop, Shop, is_not_cancelled
from tallyworks.plans.learning import dropout, silver
from tallyworks.plans.learning.bronze import ENROLMENTS
from tallyworks.sources.raw import read_raw
from tests.messy_tables import messy_tables
from tests.support import raw_frame, collect_tuples

MESSY_TABLES = messy_tables(seed=5)


@pytest.fixture
def readers(spark, data_root):
    return {
        "sample": partial(read_raw, spark, str(data_root / "sf0.1")),
        "messy": lambda name: raw_frame(spark, name, MESSY_TABLES[name]),
        "empty": partial(raw_frame, spark),
    }


@pytest.fixture(params=["sample", "messy", "empty"])
def any_shop(request, readers):
    return RawShop(readers[request.param])


def silver_from(read_table):
    return silver.build_silver_enrolments(
        read_table(ENROLMENTS), silver.Details.read(read_table)
    )


def area_under_curve(labels, scores):
    positives = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def split_purchases(shop, as_of, by="customer_id"):
    """Return the products bought per customer or order, split into before and on/after `as_of`."""
    before, after = defaultdict(set), defaultdict(set)
    purchases_df = shop.items.where("quantity > 0").join(shop.products, "product_id")
    dated_purchases_df = purchases_df.join(shop.customer_orders, "order_id")
    for row in (
        dated_purchases_df.select(by, "product_id", "order_date").toArrow().to_pylist()
    ):
        split = before if row["order_date"].date() < as_of else after
        split[row[by]].add(row["product_id"])
    return before, after


def get_recommendations(shop, as_of):
    recommended = defaultdict(list)
    rows = sorted(collect_tuples(recommendations.product_recommendations(shop, as_of)))
    for customer, rank, product in rows:
        recommended[customer].append(product)
        assert rank == len(recommended[customer])
    return recommended


def without_later_orders(shop, as_of):
    prior_orders_df = shop.orders.where(F.col("order_date").cast("date") < as_of)
    return Shop(lambda name: prior_orders_df if name == ORDERS else shop.table(name))


def test_approx_unique_customer_counts_are_within_tolerance(any_shop):
    customers_by_month = defaultdict(list)
    seen_customers = set()
    non_cancelled_df = any_shop.dated_orders.where(is_not_cancelled())
    for customer, timestamp in collect_tuples(
        non_cancelled_df, "customer_id", "order_date"
    ):
        customers_by_month[f"{timestamp:%Y-%m}"].append(customer)

    rows = sorted(collect_tuples(trends.approx_monthly_unique_customers(any_shop)))
    assert [row[0] for row in rows] == sorted(customers_by_month)
    for month, order_count, monthly_estimate, cumulative_estimate in rows:
        seen_customers.update(customers_by_month[month])
        assert order_count == len(customers_by_month[month])
        assert monthly_estimate == pytest.approx(
            len(set(customers_by_month[month])), rel=0.05, abs=2
        )
        assert cumulative_estimate == pytest.approx(
            len(seen_customers), rel=0.05, abs=2
        )


def test_tier_cutoff_rank_error_is_within_half_a_percent(any_shop):
    revenue_df = customers.lifetime_revenue(any_shop).dropna()
    values = [float(value) for _, value in collect_tuples(revenue_df)]

    rows = collect_tuples(customers.approx_customer_value_cutoffs(any_shop))
    assert [row[:2] for row in rows] == [
        ("Platinum", 0.75),
        ("Gold", 0.5),
        ("Silver", 0.25),
    ]
    for _, quantile, count, cutoff in rows:
        assert count == len(values)
        assert (cutoff is None) == (count == 0)
        assert (
            sum(value < cutoff - 0.01 for value in values)
            <= (quantile + 0.005) * count + 1
        )
        assert (
            sum(value > cutoff + 0.01 for value in values)
            <= (1.005 - quantile) * count + 1
        )


def test_lapse_model_outperforms_constant_baseline(readers):
    predictions = lapse.customer_lapse_prediction(
        RawShop(readers["sample"]), date(2025, 9, 1)
    ).toPandas()
    assert area_under_curve(predictions.lapsed, predictions.lapse_probability) >= 0.85
    assert (
        (predictions.lapse_probability - predictions.lapsed) ** 2
    ).mean() < predictions.lapsed.var(ddof=0)


@pytest.mark.parametrize(
    "as_of", [date(2020, 1, 1), date(2024, 2, 15), date(2025, 3, 1)]
)
def test_future_orders_set_lapse_labels_without_leaking_into_predictions(
    readers, as_of
):
    shop = RawShop(readers["messy"])
    cutoff = datetime.combine(as_of, datetime.min.time())
    orders = collect_tuples(shop.customer_orders, "customer_id", "order_date")
    active_customers = {
        customer
        for customer, timestamp in orders
        if cutoff <= timestamp < cutoff + timedelta(days=90)
    }
    existing_customers = {
        customer for customer, timestamp in orders if timestamp < cutoff
    }
    expected = {
        customer: int(customer not in active_customers)
        for customer in existing_customers
    }

    rows = collect_tuples(lapse.customer_lapse_prediction(shop, as_of))
    history_only_rows = collect_tuples(
        lapse.customer_lapse_prediction(without_later_orders(shop, as_of), as_of)
    )

    assert sorted(row[:2] for row in rows) == sorted(expected.items())
    assert all(0 <= row[2] <= 1 for row in rows)
    assert sorted(row[::2] for row in rows) == sorted(
        row[::2] for row in history_only_rows
    )


def test_dropout_model_meets_auc_and_calibration_thresholds(readers):
    predictions_df = dropout.dropout_prediction(
        silver_from(readers["sample"]), date(2024, 10, 1)
    )
    labelled = predictions_df.dropna(subset="dropped").toPandas()
    assert area_under_curve(labelled.dropped, labelled.dropout_probability) >= 0.60
    assert labelled.dropout_probability.mean() == pytest.approx(
        labelled.dropped.mean(), abs=0.05
    )


@pytest.mark.parametrize(
    "as_of", [date(2020, 1, 1), date(2024, 10, 1), date(2030, 1, 1)]
)
def test_all_new_enrolments_are_scored_without_target_leakage(readers, as_of):
    enrolments_df = silver_from(readers["messy"])
    is_historical = F.col("enrol_date") < as_of
    outcome_columns = [
        "status",
        "progress_pct",
        "last_activity_date",
        "actual_completion_date",
    ]
    outcome_columns += ["assessment_score", "feedback_rating", "certificate_issued"]
    masked_df = enrolments_df.withColumns(
        {name: F.when(is_historical, F.col(name)) for name in outcome_columns}
    )
    labels = {"Dropped": 1, "Completed": 0}
    new_enrolments = collect_tuples(
        enrolments_df.where(~is_historical), "enrolment_id", "status"
    )

    rows = collect_tuples(dropout.dropout_prediction(enrolments_df, as_of))
    masked_rows = collect_tuples(
        dropout.dropout_prediction(masked_df.drop("learning_duration_days"), as_of)
    )

    assert sorted(row[:2] for row in rows) == sorted(
        (key, labels.get(status)) for key, status in new_enrolments
    )
    assert all(0 <= row[2] <= 1 for row in rows)
    assert sorted(row[::2] for row in rows) == sorted(row[::2] for row in masked_rows)


def test_recommendations_outperform_best_seller_baseline(readers):
    shop = RawShop(readers["sample"])
    as_of = date(2025, 9, 1)
    before, after = split_purchases(shop, as_of)
    buyer_counts = Counter(
        product for purchased in before.values() for product in purchased
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        customer: list(
            islice((product for product in best_sellers if product not in purchased), 5)
        )
        for customer, purchased in before.items()
    }

    def count_hits(recommended):
        return sum(
            not after[customer].isdisjoint(recommended[customer]) for customer in before
        )

    assert count_hits(get_recommendations(shop, as_of)) >= 1.1 * count_hits(baseline)


@pytest.mark.parametrize("tables", ["messy", "empty"])
def test_recommends_up_to_five_unpurchased_products_per_buyer(readers, tables):
    shop = RawShop(readers[tables])
    as_of = date(2025, 3, 1)
    all_products = {
        product for (product,) in collect_tuples(shop.products, "product_id")
    }
    before, _ = split_purchases(shop, as_of)

    recommended = get_recommendations(shop, as_of)

    assert recommended == get_recommendations(without_later_orders(shop, as_of), as_of)
    assert recommended.keys() == before.keys()
    for customer, products in recommended.items():
        candidates = all_products - before[customer]
        assert (
            len(candidates.intersection(products))
            == len(products)
            == min(5, len(candidates))
        )


def test_recommendations_match_brute_force_scoring(spark, data_root, monkeypatch):
    # Broadcast only a few top ranks so that most customers also need lower-ranked products.
    monkeypatch.setattr("tallyworks.plans.commerce.recommendations._RANKS_PER_ROW", 8)
    shop = RawShop.in_folder(spark, str(data_root / "sf0.001"))
    as_of = date(2025, 9, 1)
    all_products = [
        product for (product,) in collect_tuples(shop.products, "product_id")
    ]
    before, _ = split_purchases(shop, as_of)
    baskets, _ = split_purchases(shop, as_of, by="order_id")
    buyer_counts = Counter(
        product for purchased in before.values() for product in purchased
    )
    product_counts = Counter(
        product for basket in baskets.values() for product in basket
    )
    pair_counts = Counter(
        pair for basket in baskets.values() for pair in permutations(basket, 2)
    )
    rules = {
        (antecedent, consequent): count * 10**6 // (product_counts[antecedent] + 10)
        for (antecedent, consequent), count in pair_counts.items()
        if count >= 3 and count * 50 >= product_counts[antecedent]
    }

    def get_top_five(purchased):
        def sort_key(product):
            rule_score = sum(
                rules.get((antecedent, product), 0) for antecedent in purchased
            )
            return (
                -rule_score - 2 * 10**6 * buyer_counts[product] // len(before),
                -buyer_counts[product],
                product,
            )

        return sorted(set(all_products) - purchased, key=sort_key)[:5]

    expected = {
        customer: get_top_five(purchased) for customer, purchased in before.items()
    }
    assert get_recommendations(shop, as_of) == {
        customer: products for customer, products in expected.items() if products
    }
