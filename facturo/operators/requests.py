"""Many report requests, each with its own filters, answered from one scan."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facturo.functions.numbers import as_money, as_usd_total
from facturo.operators.ledger import attach_customers
from facturo.operators.revenue import monthly_revenue


@dataclass(frozen=True)
class ReportRequest:
    """Filters of one report; those left out let every row through.

    ``search`` is part of a customer name in any case, with ``%`` for any characters and
    ``_`` for any one; apostrophes in it are ignored.
    """

    years: tuple[int, ...] | None = None
    category_id: int | None = None
    customer_id: int | None = None
    search: str | None = None

    def matches(self) -> Column:
        """Whether a row meets all filters given; NULL meets none."""
        tests = [F.lit(True)]
        if self.years is not None:
            tests.append(F.col("year").isin(list(self.years)))
        if self.category_id is not None:
            tests.append(F.col("category_id") == self.category_id)
        if self.customer_id is not None:
            tests.append(F.col("customer_id") == self.customer_id)
        if self.search is not None:
            # A backslash stands for itself.
            text = self.search.replace("'", "").replace("\\", "\\\\")
            tests.append(F.col("customer_name").ilike(f"%{text}%"))
        every = tests[0]
        for test in tests[1:]:
            every = every & test
        return F.coalesce(every, F.lit(False))


def answer_requests(converted: DataFrame, customers: DataFrame, categories: DataFrame,
                    requests: Sequence[ReportRequest]) -> DataFrame:
    """Monthly revenue for each of ``requests``, which are numbered from 1.

    Documents are summed by customer and month first, so customers are looked up and
    filters tested on these few rows only, and the hot customer is one row a month.
    A row that several requests ask for counts in each.
    """
    by_customer = monthly_revenue(converted, "customer_id")
    known = attach_customers(by_customer, customers, categories)
    asked = F.array_compact(F.array(*[F.when(request.matches(), F.lit(number))
                                      for number, request in enumerate(requests, 1)]))
    return (known.withColumn("request", F.explode(asked)).groupBy("request", "year", "month")
            .agg(as_money(F.sum("gross_ars")).alias("gross_ars"),
                 as_usd_total(F.sum("gross_usd")).alias("gross_usd"),
                 as_money(F.sum("net_ars")).alias("net_ars"),
                 as_usd_total(F.sum("net_usd")).alias("net_usd"),
                 F.sum("documents").alias("documents"),
                 F.sum("credit_notes").alias("credit_notes")))
