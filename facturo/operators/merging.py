"""Carry out approved duplicate reviews: one customer for each group of joined ones.

An approved review joins two names, and an alias joins its name to a customer.
Customers that are connected by any chain of these become one, under the smallest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facturo.operators.components import connected_components
from facturo.session import stored


def _customer_of_name(aliases: DataFrame, customers: DataFrame) -> DataFrame:
    """``name, customer_id``: the smallest stored customer that has the name as an alias."""
    return (aliases.join(customers.select(F.col("id").alias("customer_id")), "customer_id",
                         "left_semi")
            .groupBy(F.col("alias_name").alias("name"))
            .agg(F.min("customer_id").alias("customer_id")))


def approved_groups(reviews: DataFrame, aliases: DataFrame, customers: DataFrame
                    ) -> tuple[DataFrame, DataFrame]:
    """Names and customers that approved reviews bring together.

    Returns ``name, survivor_id`` for every approved name whose group has a customer, and
    ``id, survivor_id, chosen_name`` for the customers of these groups.  ``chosen_name`` is
    that of the group's latest review that has one, or NULL.  Only approved names are
    followed: other aliases cannot join two customers.
    """
    approved = stored(reviews.filter("status = 'approved'")
                      .select("id", "name_a", "name_b", "canonical_name", "resolved_at"),
                      "approved-reviews")
    names = approved.select(F.explode(F.array("name_a", "name_b")).alias("name")).distinct()
    owners = stored(names.join(_customer_of_name(aliases, customers), "name"), "name-owners")

    def name_node(column: str):
        return F.concat(F.lit("name:"), F.col(column))

    links = (approved.select(name_node("name_a").alias("a"), name_node("name_b").alias("b"))
             .unionByName(owners.select(name_node("name").alias("a"),
                                        F.concat(F.lit("customer:"), F.col("customer_id"))
                                        .alias("b"))))
    found = connected_components(links)
    by_name = stored(names.join(found, name_node("name") == F.col("node")).select("name", "component"),
                     "name-groups")
    # One row for each customer: several of its names can be in the group.
    members = (owners.join(by_name, "name").select("component", F.col("customer_id").alias("id"))
               .distinct())
    survivors = members.groupBy("component").agg(F.min("id").alias("survivor_id"))
    latest = F.struct(F.col("resolved_at").isNotNull(), "resolved_at", "id")
    chosen = (approved.filter("canonical_name is not null")
              .join(by_name.withColumnRenamed("name", "name_a"), "name_a")
              .groupBy("component").agg(F.max_by("canonical_name", latest).alias("chosen_name")))
    return (by_name.join(survivors, "component").select("name", "survivor_id"),
            members.join(survivors, "component").join(chosen, "component", "left")
            .select("id", "survivor_id", "chosen_name"))


def merge_map(customers: DataFrame, merged: DataFrame) -> DataFrame:
    """``id, survivor_id, canonical_name`` for every customer, merged or not."""
    names = customers.select(F.col("id").alias("survivor_id"),
                             F.col("canonical_name").alias("stored_name"))
    return (customers.select("id").join(merged, "id", "left")
            .select("id", F.coalesce("survivor_id", "id").alias("survivor_id"), "chosen_name")
            .join(names, "survivor_id")
            .select("id", "survivor_id", F.coalesce("chosen_name", "stored_name")
                    .alias("canonical_name")))


def surviving_customers(customers: DataFrame, merged: DataFrame) -> DataFrame:
    """The next ``customers``: survivors only, under their group's name.

    A survivor without a category takes that of the smallest id in its group that has one.
    """
    group = (customers.join(merged, "id").groupBy(F.col("survivor_id").alias("id"))
             .agg(F.first("chosen_name").alias("chosen_name"),
                  F.min_by("category_id", F.when(F.col("category_id").isNotNull(), F.col("id")))
                  .alias("group_category")))
    gone = merged.filter("id != survivor_id").select("id")
    return (customers.join(gone, "id", "left_anti").join(group, "id", "left")
            .select("id", F.coalesce("chosen_name", "canonical_name").alias("canonical_name"),
                    F.coalesce("category_id", "group_category").alias("category_id")))


def surviving_aliases(aliases: DataFrame, customers: DataFrame, approved_names: DataFrame,
                      merged: DataFrame) -> DataFrame:
    """The next ``customer_aliases``: they point to survivors, each once.

    Approved names that no customer has are added.  An alias of a customer that is not
    stored moves to the survivor if its name is approved; else it stays.
    """
    exists = customers.select(F.col("id").alias("customer_id"), F.lit(True).alias("exists"))
    moved = merged.select(F.col("id").alias("customer_id"), "survivor_id")
    named = approved_names.select(F.col("name").alias("alias_name"),
                                  F.col("survivor_id").alias("group_id"))
    kept = (aliases.join(moved, "customer_id", "left").join(exists, "customer_id", "left")
            .join(named, "alias_name", "left")
            .select(F.coalesce("survivor_id", F.when(F.col("exists").isNull(), F.col("group_id")),
                               "customer_id").alias("customer_id"), "alias_name"))
    new = (named.select(F.col("group_id").alias("customer_id"), "alias_name")
           .join(aliases, "alias_name", "left_anti"))
    return kept.unionByName(new.select("customer_id", "alias_name")).distinct()


def repointed_documents(docs: DataFrame, merged: DataFrame) -> DataFrame:
    """``docs`` with the survivor in place of every merged customer; no document is lost.

    Only customers that give way are looked up, so the table is small beside the
    documents, and the planner broadcasts it once its size is measured.
    """
    gone = merged.filter("id != survivor_id").select(F.col("id").alias("customer_id"), "survivor_id")
    return (docs.join(gone, "customer_id", "left")
            .withColumn("customer_id", F.coalesce("survivor_id", "customer_id"))
            .select(*docs.columns))
