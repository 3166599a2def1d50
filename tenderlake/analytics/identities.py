"""Identity resolution for customers whose spend is split across multiple person ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tenderlake.functions.money import cast_decimals_to_double, total
from tenderlake.functions.values import non_empty
from tenderlake.marts.cleaning import typed_customers
from tenderlake.marts.rollup import PERSON_KEY, aggregate_person_spend
from tenderlake.operators.components import with_component
from tenderlake.operators.joins import skew_join
from tenderlake.sinks.scratch import materialize
from tenderlake.sources.lake import open_lake


def customer_identity_groups(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Group person ids into connected components, linking ids that share an account in the raw records.

    Each id is returned with its group's smallest id, size and total spend. An account's person ids are linked to
    its smallest one rather than pairwise, so the number of edges grows linearly.
    """
    raw = open_lake(spark, lake_dir)
    customers = typed_customers(
        raw["customers"].filter(non_empty("customer_id") & non_empty(PERSON_KEY))
    )
    accounts = customers.groupBy("customer_id").agg(
        F.min(PERSON_KEY).alias("anchor"), F.max(PERSON_KEY).alias("largest")
    )
    edges = skew_join(
        customers, accounts.filter("anchor < largest"), "customer_id", "inner"
    ).select(PERSON_KEY, "anchor")
    persons = (
        customers.select(PERSON_KEY)
        .distinct()
        .join(aggregate_person_spend(raw), PERSON_KEY, "left")
    )
    members = materialize(
        with_component(
            persons.select(PERSON_KEY, "total_payment_value"),
            PERSON_KEY,
            edges,
            "group_id",
        )
    )
    groups = members.groupBy("group_id").agg(
        count("*").alias("group_size"),
        total("total_payment_value").alias("group_payment_value"),
    )
    return cast_decimals_to_double(
        skew_join(members, groups, "group_id").select(PERSON_KEY, *groups.columns)
    )
