"""Customer churn prediction."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.logistic import fit_logistic_regression
from tallyworks.plans.commerce.shop import Shop
from tallyworks.sources.scratch import materialize


def customer_lapse_prediction(
    shop: Shop, as_of: date, horizon_days: int = 90
) -> DataFrame:
    """Predict each customer's probability of placing no order in the `horizon_days` from `as_of`.

    The model is trained on a snapshot taken one horizon earlier, whose labels are known by
    `as_of`. Features cover order recency, frequency and tenure. Orders on or after `as_of` only
    populate the `lapsed` label, which can be used to evaluate the prediction.
    """
    training_cutoff = as_of - timedelta(days=horizon_days)
    age = F.col("age")
    features = {
        "days_since_last": F.min(F.when(age > 0, age)),
        "days_since_first": F.max(age),
        "orders_in_horizon": F.count_if(age.between(1, horizon_days)),
        "orders_in_year": F.count_if(age.between(1, 365)),
        "orders_ever": F.count_if(age > 0),
    }
    lapsed = F.count_if(age.between(1 - horizon_days, 0)) == 0
    snapshots = materialize(
        shop.customer_orders.withColumn(
            "cutoff", F.explode(F.lit([training_cutoff, as_of]))
        )
        .withColumn("age", F.datediff("cutoff", "order_date"))
        .groupBy("cutoff", "customer_id")
        .agg(
            lapsed.cast("int").alias("lapsed"),
            *[features[name].alias(name) for name in features]
        )
        .filter(F.col("orders_ever") > 0),
        "customer-history",
    )
    train_df = snapshots.filter(F.col("cutoff") == training_cutoff)
    probability = fit_logistic_regression(
        train_df, "lapsed", [F.log1p(name) for name in features]
    )
    return snapshots.filter(F.col("cutoff") == as_of).select(
        "customer_id", "lapsed", probability.alias("lapse_probability")
    )
