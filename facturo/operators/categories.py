"""Category reports and category maintenance.

Reports build on the customer summary, so customers with net <= 0 are
absent and slices need not add up to the global net.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facturo.functions.numbers import zero_money, as_money, percent_of
from facturo.operators.ledger import UNCATEGORISED, UNCATEGORISED_COLOR



def _slice_name():
    return F.coalesce(F.col("category_name"), F.lit(UNCATEGORISED))


def category_mix(summary: DataFrame) -> DataFrame:
    """Summary net pesos by category name; NULL name is its own slice.

    The colour is that of the slice's first row in summary order, grey when
    NULL.
    """
    first_key = F.struct((-F.col("net_ars")).alias("n"),
                         F.col("customer_id").isNull().alias("z"),
                         F.col("customer_id").alias("c"), F.col("cuit").alias("t"))
    return (summary.groupBy(_slice_name().alias("category_name"))
            .agg(F.min_by("category_color", first_key).alias("_color"),
                 as_money(F.sum("net_ars")).alias("net_ars"))
            .select("category_name",
                    F.coalesce("_color", F.lit(UNCATEGORISED_COLOR)).alias("color"),
                    "net_ars"))


def category_share(summary: DataFrame) -> DataFrame:
    """Each slice's percent of the total over slices, one decimal."""
    slices = summary.groupBy(_slice_name().alias("category_name")).agg(
        as_money(F.sum("net_ars")).alias("net_ars"))
    # One row per category name: the unpartitioned total is bounded.
    total = F.sum("net_ars").over(Window.partitionBy())
    return slices.select("category_name", "net_ars",
                         percent_of(F.col("net_ars"), total, 1, 5).alias("share"))


def category_scorecard(categories: DataFrame, summary: DataFrame) -> DataFrame:
    """Every category with net, customers, share and average per customer.

    Uncategorised customers and unknown category ids are left out; an empty
    category shows zeros.
    """
    per_cat = (summary.filter(F.col("category_id").isNotNull())
               .groupBy("category_id")
               .agg(F.sum("net_ars").alias("_net"), F.count(F.lit(1)).alias("_cust")))
    cats = categories.select(F.col("id").alias("category_id"),
                             F.col("name").alias("category_name"), "color")
    joined = cats.join(per_cat, "category_id", "left").select(
        "category_id", "category_name", "color",
        as_money(F.coalesce("_net", zero_money())).alias("net_ars"),
        F.coalesce(F.col("_cust"), F.lit(0)).cast("long").alias("customers"))
    # One row per category: these windows are bounded by the category list.
    total = F.sum("net_ars").over(Window.partitionBy())
    ranked = F.row_number().over(Window.orderBy(F.col("net_ars").desc(), F.col("category_id")))
    avg = F.when(F.col("customers") > 0,
                 F.round(F.try_divide(F.col("net_ars"), F.col("customers")), 2)).otherwise(zero_money())
    return joined.select(
        ranked.cast("int").alias("rank"), "category_id", "category_name", "color", "net_ars",
        "customers", percent_of(F.col("net_ars"), total, 1, 5).alias("share"),
        as_money(avg).alias("avg_ticket"))


#: Rules are found by this many characters of their longest literal part.
_GRAM = 3


def _rule_gram(pattern: Column) -> Column:
    """The start of the longest part without wildcards; empty if all parts are shorter."""
    parts = F.transform(F.split(pattern, r"\\.|[%_]"), lambda part: F.struct(
        F.length(part).alias("size"), part.alias("text")))
    longest = F.array_max(parts)
    return F.when(longest["size"] >= _GRAM, F.substring(longest["text"], 1, _GRAM)).otherwise("")


def _name_grams(name: Column) -> Column:
    """Every run of characters of a name that a rule can be found by, and the empty one."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(name) - _GRAM + 1, F.lit(1)))
    grams = F.transform(starts, lambda at: F.substring(name, at, F.lit(_GRAM)))
    return F.array_distinct(F.array_append(grams, F.lit("")))


def assign_categories(customers: DataFrame, rules: DataFrame) -> DataFrame:
    """Set each customer's category from ordered name patterns.

    A rule matches when the whole canonical name matches its LIKE pattern
    ignoring case; the matching rule with the highest ``rule_no`` wins, and a
    customer no rule matches keeps its stored category.  A name is only tested
    against rules that share three characters in a row with it, which an
    equi-join finds, and against the few rules without so long a literal part.
    """
    r = rules.select("rule_no", F.lower("pattern").alias("_pattern"),
                     F.col("category_id").alias("_rule_cat")).withColumn(
                         "_gram", _rule_gram(F.col("_pattern")))
    names = customers.select("id", F.lower("canonical_name").alias("_name"))
    matched = (names.withColumn("_gram", F.explode(_name_grams(F.col("_name"))))
               .join(r, "_gram").filter(F.expr("_name LIKE _pattern"))
               .groupBy("id").agg(F.max_by("_rule_cat", "rule_no").alias("_new_cat")))
    return (customers.join(matched, "id", "left")
            .select("id", "canonical_name",
                    F.coalesce(F.col("_new_cat"), F.col("category_id")).cast("int")
                    .alias("category_id")))


def add_categories(old: DataFrame, new: DataFrame) -> DataFrame:
    """Add ``(name, color)`` categories whose name is not stored yet.

    New ids continue after the largest stored id, in name order; a name
    given twice is added once (the smallest colour).
    """
    fresh = (new.select("name", "color").filter(F.col("name").isNotNull())
             .groupBy("name").agg(F.min("color").alias("color"))
             .join(old.select("name"), "name", "left_anti"))
    base = old.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))
    # New categories are an admin list: numbering them in one window is bounded.
    numbered = fresh.withColumn("_pos", F.row_number().over(Window.orderBy("name")))
    added = (numbered.withColumn("_k", F.lit(1))
             .join(F.broadcast(base.withColumn("_k", F.lit(1))), "_k")
             .select((F.col("_base") + F.col("_pos")).cast("int").alias("id"), "name", "color"))
    return old.select("id", "name", "color").unionByName(added)
