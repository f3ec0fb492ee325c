"""A clean customer table: one row per customer out of repeated and conflicting export rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.config import CUSTOMER_COLUMNS

PLANS = ("free", "pro", "enterprise")
# What the export pads plan names with.
_PADDING = " \t\n\r"


def standard_plan(plan: Column) -> Column:
    """``free``, ``pro`` or ``enterprise`` whatever the case and padding; NULL for any other name."""
    name = F.lower(F.btrim(plan, F.lit(_PADDING)))
    return F.when(name.isin(*PLANS), name)


def clean_customers(customers: DataFrame) -> DataFrame:
    """One row per ``customer_id``, from the rows with the latest contract end (no contract is earliest).

    Plan, signup day and label are the one value that these rows agree on, NULLs aside, and NULL
    where they hold none or several.  ``source_rows`` counts the customer's stored rows;
    ``conflicting`` tells whether they are not all identical as stored.  An empty table gives an
    empty table.

    Both aggregations keep a fixed-size state per key and are combined before they are
    shuffled, so a customer with very many stored rows is no burden to one task.
    """
    label = F.col("churned")
    stored = F.struct(*CUSTOMER_COLUMNS)
    values = {
        "plan_type": standard_plan(F.col("plan_type")),
        "signup_date": F.col("signup_date"),
        "churned": F.when(label.isin(0, 1), label),
    }
    by_contract = customers.groupBy("customer_id", "contract_end_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(stored).alias("first_stored"),
        F.max(stored).alias("last_stored"),
        *[F.min(v).alias(f"least_{n}") for n, v in values.items()],
        *[F.max(v).alias(f"most_{n}") for n, v in values.items()],
    )
    agreed = [F.when(F.col(f"least_{n}") == F.col(f"most_{n}"), F.col(f"least_{n}")).alias(n) for n in values]
    # NULL is the smallest value of a struct's field, so the largest struct has the latest contract end.
    latest = F.max(F.struct("contract_end_date", *agreed)).alias("latest")
    merged = by_contract.groupBy("customer_id").agg(
        latest,
        F.sum("rows").alias("source_rows"),
        (~F.min("first_stored").eqNullSafe(F.max("last_stored"))).alias("conflicting"),
    )
    return merged.select(
        "customer_id", *[F.col(f"latest.{n}").alias(n) for n in CUSTOMER_COLUMNS[1:]], "source_rows", "conflicting"
    )


def conflicting_rows(customers: DataFrame, clean: DataFrame) -> DataFrame:
    """The stored rows of the customers whose rows conflict, as they are."""
    return customers.join(clean.where("conflicting").select("customer_id"), "customer_id", "left_semi")
