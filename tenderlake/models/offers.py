"""Estimated gains from better payment options and personalised offers.

The exports contain no experiments or past campaigns, so causal effects cannot be measured. These are scenarios:
observed behaviour multiplied by a few stated assumptions, which should be replaced by the results of real experiments.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    desc,
    exp,
    expm1,
    floor,
    greatest,
    lit,
    log,
    log2,
    struct,
    when,
    zeroifnull,
)

from tenderlake.errors import UsageError
from tenderlake.functions.labels import is_unfulfilled
from tenderlake.functions.money import (
    cast_decimals_to_double,
    mean_amount,
    safe_divide,
    sum_measures,
    total,
)
from tenderlake.functions.values import non_empty
from tenderlake.marts.rollup import PERSON_KEY
from tenderlake.models.features import aggregate_account_features, build_paid_orders
from tenderlake.sinks.scratch import materialize
from tenderlake.sources.lake import RawTables, open_lake

_DAYS_PER_YEAR = 365
# Prior weight, in orders, for shrinking a person's financed share toward that of all high-value persons.
_PRIOR_ORDERS = 2


@dataclass(frozen=True)
class Offer:
    """An offer's assumed ``lift`` in targeted spend, and its ``cost`` as a share of that spend after the lift."""

    lift: float
    cost: float

    def net_return(self, margin: float) -> float:
        """Return the profit per unit of targeted spend."""
        return self.lift * margin - (1 + self.lift) * self.cost


@dataclass(frozen=True)
class OfferTerms:
    """The assumed gross margin on sales, and the three offers.

    ``shortest_history_days`` is the lower bound on customer tenure when annualising spend, so that a first purchase
    last week is not extrapolated to fifty orders a year.
    """

    margin: float = 0.30
    shortest_history_days: int = 180
    cashback: Offer = Offer(lift=0.10, cost=0.015)
    installments: Offer = Offer(lift=0.15, cost=0.025)
    loyalty: Offer = Offer(lift=0.10, cost=0.012)

    def __post_init__(self) -> None:
        if self.shortest_history_days < 1:
            raise UsageError("shortest_history_days must be at least 1")


def _estimate_basket_lift(card_orders: DataFrame) -> DataFrame:
    """Return a single row with the within-person lift in order value when using installments, clipped at 0."""
    log_order_value = log("total_order_value")
    used_installments = col("used_installments")
    orders_by_person = card_orders.filter(non_empty(PERSON_KEY)).groupBy(PERSON_KEY)
    log_diffs = orders_by_person.agg(
        (
            avg(when(used_installments, log_order_value))
            - avg(when(~used_installments, log_order_value))
        ).alias("gap")
    )
    return log_diffs.agg(greatest(expm1(avg("gap")), lit(0.0)))


def _compare_to_national_rates(orders: DataFrame) -> DataFrame:
    """Return each state's installment orders and lost value, both observed and expected at national rates."""
    is_upfront_card = col("used_card") & ~col("used_installments")
    band = floor(log2("total_order_value"))
    observed = {
        "total_orders": count("*"),
        "total_payment_value": F.sum("total_payment_value"),
        "installment_orders": count_if("used_installments"),
        "lost_value": total("total_payment_value", where=col("lost")),
        "single_orders": count_if(is_upfront_card),
        "single_value": total("total_order_value", where=is_upfront_card),
    }
    strata = orders.groupBy("customer_state", "used_card", band.alias("band"))
    strata = strata.agg(
        *(expression.alias(name) for name, expression in observed.items())
    )

    def apply_national_rate(outcome_col: str, volume_col: str) -> Column:
        national_window = Window.partitionBy("used_card", "band")
        return col(volume_col) * safe_divide(
            F.sum(outcome_col).over(national_window),
            F.sum(volume_col).over(national_window),
        )

    expected = {
        "expected_installment_orders": apply_national_rate(
            "installment_orders", "total_orders"
        ),
        "expected_lost_value": apply_national_rate("lost_value", "total_payment_value"),
    }
    return (
        strata.withColumns(expected)
        .groupBy("customer_state")
        .agg(*sum_measures(*observed, *expected))
    )


def payment_option_revenue_uplift(
    spark: SparkSession, lake_dir: str, causal_share: float = 0.5
) -> DataFrame:
    """Estimate each state's revenue uplift if its payment behaviour matched national rates.

    The comparison is stratified by card use and order value band, each band spanning a factor of two.
    ``installment_gain`` comes from the state's shortfall in installment card orders; each such order grows by
    ``causal_share`` of the within-person lift. ``recovery_gain`` is the value lost to canceled and unavailable
    orders in excess of the national rate.
    """
    paid_orders = build_paid_orders(open_lake(spark, lake_dir)).filter(
        "total_order_value > 0 AND total_payment_value > 0"
    )
    selected_cols = [
        PERSON_KEY,
        "customer_state",
        "total_payment_value",
        "total_order_value",
        "used_card",
        "used_installments",
    ]
    orders = materialize(
        paid_orders.filter(non_empty("customer_state")).select(
            *selected_cols, is_unfulfilled().alias("lost")
        )
    )

    installment_shortfall = col("expected_installment_orders") - col(
        "installment_orders"
    )
    lift = _estimate_basket_lift(orders.filter("used_card")).scalar() * causal_share
    gains = {
        "installment_gain": greatest(
            installment_shortfall * mean_amount("single_value", "single_orders") * lift,
            lit(0.0),
        ),
        "recovery_gain": greatest(
            col("lost_value") - col("expected_lost_value"), lit(0.0)
        ),
    }
    state_uplift = (
        _compare_to_national_rates(orders)
        .withColumns(gains)
        .withColumn("revenue_uplift", col("installment_gain") + col("recovery_gain"))
        .withColumn(
            "uplift_pct",
            safe_divide(100 * col("revenue_uplift"), "total_payment_value"),
        )
        .drop("single_orders", "single_value")
    )
    return cast_decimals_to_double(
        state_uplift.orderBy(desc("revenue_uplift"), "customer_state")
    )


def _build_high_value_features(raw: RawTables, shortest_history_days: int) -> DataFrame:
    """Return order count, annualised spend, financed share and lapse risk for each high-value person."""
    agg_exprs = [
        count_if("used_installments").alias("financed_orders"),
        F.min("order_purchase_date").alias("first_day"),
        F.max("order_purchase_date").alias("last_day"),
    ]
    accounts, high_value_persons = aggregate_account_features(raw, agg_exprs)
    person_features = accounts.groupBy(PERSON_KEY).agg(
        *sum_measures("total_orders", "total_payment_value", "financed_orders"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )
    persons = materialize(person_features.join(high_value_persons, PERSON_KEY, "left"))
    is_high_value = col("is_high_value")
    order_count = col("total_orders")
    prior_share_expr = safe_divide(
        total("financed_orders", where=is_high_value),
        total(order_count, where=is_high_value),
    )
    as_of_date, prior_share = persons.agg(
        F.max("last_day"), zeroifnull(prior_share_expr)
    ).first()

    tenure_days = greatest(
        datediff(lit(as_of_date), "first_day"), lit(shortest_history_days)
    )
    missed_orders = (
        datediff(lit(as_of_date), "last_day") * order_count / tenure_days - 1
    )
    return persons.filter(is_high_value).select(
        PERSON_KEY,
        "total_orders",
        greatest(
            safe_divide(col("total_payment_value") * _DAYS_PER_YEAR, tenure_days),
            lit(0.0),
        ).alias("yearly_spend"),
        (
            (col("financed_orders") + _PRIOR_ORDERS * prior_share)
            / (order_count + _PRIOR_ORDERS)
        ).alias("financed_share"),
        (1 - exp(-greatest(missed_orders, lit(0.0)))).alias("lapse_risk"),
    )


def personalised_payment_offers(
    spark: SparkSession, lake_dir: str, terms: OfferTerms = OfferTerms()
) -> DataFrame:
    """Return each high-value person's features and the offer with the highest expected yearly profit.

    Interest-free installments target the spend that the person tends to finance, cashback targets spend paid up
    front, and a loyalty reward targets spend at risk of churn: ``lapse_risk`` grows once the person has been inactive
    for longer than their average order interval. ``worthwhile`` is false if even the best offer is not profitable.
    """
    profit_rates = {
        "cashback": (1 - col("financed_share"))
        * terms.cashback.net_return(terms.margin),
        "installments": col("financed_share")
        * terms.installments.net_return(terms.margin),
        "loyalty": col("lapse_risk") * terms.loyalty.net_return(terms.margin),
    }
    candidates = (
        struct(rate.alias("rate"), lit(offer).alias("offer"))
        for offer, rate in profit_rates.items()
    )
    best_offer = greatest(*candidates)
    profit = best_offer["rate"] * col("yearly_spend")
    persons = _build_high_value_features(
        open_lake(spark, lake_dir), terms.shortest_history_days
    )
    return persons.withColumns(
        {
            "offer": best_offer["offer"],
            "expected_profit": profit,
            "worthwhile": profit > 0,
        }
    )
