"""Standardise spelling variants that split one city into several rows in the regional reports."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    count_distinct,
    lit,
    nullif,
    struct,
    to_json,
)

from tenderlake.functions.money import cast_decimals_to_double, sum_measures
from tenderlake.functions.values import non_empty
from tenderlake.marts.places import LOCATION_KEYS
from tenderlake.marts.rollup import PERSON_KEY, aggregate_account_spend
from tenderlake.operators.joins import skew_join
from tenderlake.sinks.scratch import materialize
from tenderlake.sources.lake import open_lake


def folded(name: Column | str) -> Column:
    """Lowercase and NFD-normalise a name, remove nonspacing marks and trim spaces. Nulls are preserved.

    Spark has no Unicode normalisation, so this uses a Python UDF that handles each distinct name once per Arrow batch.
    """

    def normalise(text: str) -> str:
        decomposed = unicodedata.normalize("NFD", text.lower())
        return "".join(
            char for char in decomposed if unicodedata.category(char) != "Mn"
        ).strip(" ")

    def normalise_batch(names: pa.Array) -> pa.Array:
        encoded = names.dictionary_encode()
        return pa.array(
            map(normalise, encoded.dictionary.to_pylist()), pa.string()
        ).take(encoded.indices)

    return arrow_udf(normalise_batch, "string")(name)


def city_name_resolution(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Map each state and city spelling to its canonical name, with the city's customer count and payment value.

    Spellings match if they differ only in case, accents, Unicode form or surrounding spaces. Cities with the same
    name in different states stay separate. The canonical spelling is the one with the most orders, with ties broken
    lexicographically. A customer who appears under several spellings is counted once.
    """
    account_spend = aggregate_account_spend(open_lake(spark, lake_dir)).filter(
        non_empty("customer_state") & non_empty("customer_city")
    )
    city_key = to_json(array(*map(folded, LOCATION_KEYS))).alias("city")
    accounts = materialize(
        account_spend.select(
            city_key, *LOCATION_KEYS, PERSON_KEY, "total_orders", "total_payment_value"
        )
    )
    spellings = materialize(
        accounts.groupBy("city", *LOCATION_KEYS).agg(
            *sum_measures("total_orders", "total_payment_value")
        )
    )

    canonical = F.min(struct(-col("total_orders"), *LOCATION_KEYS))
    cities = spellings.groupBy("city").agg(
        canonical["customer_state"].alias("standard_state"),
        canonical["customer_city"].alias("standard_city"),
        count("*").alias("spellings"),
        F.sum("total_payment_value").alias("city_payment_value"),
    )
    customer_counts = accounts.groupBy("city").agg(
        count_distinct(nullif(PERSON_KEY, lit(""))).alias("city_customers")
    )
    output_cols = [
        "standard_state",
        "standard_city",
        "spellings",
        "city_customers",
        "city_payment_value",
    ]
    return cast_decimals_to_double(
        skew_join(spellings, cities.join(customer_counts, "city"), "city").select(
            *LOCATION_KEYS, *output_cols
        )
    )
