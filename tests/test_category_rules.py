"""Category rules against testing every name with every pattern."""

import random

from pyspark.sql import functions as F

from facturo.operators.categories import assign_categories


def test_equals_every_name_against_every_rule(spark):
    # Made-up names and patterns over few letters, with wildcards and escapes anywhere.
    rng = random.Random(4)
    names = ["".join(rng.choice("AbÑ% _") for _ in range(rng.randint(0, 9))) for _ in range(300)]
    patterns = ["".join(rng.choice(["a", "B", "ñ", "%", "%", "_", "\\%", "\\_", " "])
                        for _ in range(rng.randint(1, 7))) for _ in range(120)]
    customers = spark.createDataFrame([(i, n, 99 if i % 2 else None) for i, n in enumerate(names)],
                                      "id long, canonical_name string, category_id int")
    rules = spark.createDataFrame([(i, p, i + 1000) for i, p in enumerate(patterns)],
                                  "rule_no int, pattern string, category_id int")
    every = (customers.crossJoin(rules.select("rule_no", "pattern"))
             .filter(F.expr("lower(canonical_name) LIKE lower(pattern)"))
             .groupBy("id").agg(F.max("rule_no").alias("rule_no")))
    best = {r.id: r.rule_no + 1000 for r in every.collect()}
    assigned = assign_categories(customers, rules)
    got = {r.id: r.category_id for r in assigned.collect()}
    assert len(best) > 50
    assert got == {i: best.get(i, 99 if i % 2 else None) for i in range(len(names))}
    assert "NestedLoop" not in assigned._jdf.queryExecution().executedPlan().toString()
