"""Identity resolution for customer ids that belong to the same person or household."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, translate, trim

from martmill.functions.text import all_non_empty, present
from martmill.operators.components import connected_components
from martmill.operators.joins import Lookup, broadcast_if_small, look_up
from martmill.operators.scratch import materialize_if_needed


def resolve_customer_identities(raw_sales: DataFrame) -> DataFrame:
    """Return each customer id with the minimum id and the size of its identity group.

    A group is a connected component of ids linked by shared email addresses. Emails are normalized
    by trimming spaces and lowercasing ASCII letters. Each id is linked only to the minimum id for
    an email, so a widely shared email adds one edge per id rather than one per pair.
    """
    normalized_email = translate(
        trim("customer_email"), ascii_uppercase, ascii_lowercase
    )
    customer_emails = materialize_if_needed(
        raw_sales.select(
            col("sale_customer_id").alias("customer_id"),
            normalized_email.alias("address"),
        )
        .filter(present("customer_id"))
        .distinct()
    )
    non_empty_emails = customer_emails.filter(all_non_empty("address"))
    shared_emails = (
        non_empty_emails.groupBy("address")
        .agg(F.min("customer_id").alias("target"), count("*").alias("users"))
        .filter(col("users") > 1)
        .drop("users")
    )
    email_matches = look_up(non_empty_emails, Lookup(shared_emails, ["address"]))
    edges = email_matches.selectExpr("customer_id AS source", "target")

    components = connected_components(edges).withColumnRenamed("node", "customer_id")
    groups = components.groupBy("component").agg(
        F.min("customer_id").alias("group_id"), count("*").alias("group_size")
    )
    members = look_up(components, Lookup(groups, ["component"]))
    all_customers = customer_emails.select("customer_id").distinct()
    return all_customers.join(
        broadcast_if_small(members), "customer_id", "left"
    ).select(
        "customer_id",
        coalesce("group_id", "customer_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
