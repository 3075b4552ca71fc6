"""Display labels for exported reports: Spanish month names and compact money.

Money text: sign, then ``$`` (pesos) or ``USD `` (dollars), then the
absolute value scaled to millions (``M``) from 1e6 or thousands (``k``)
from 1e3.  Decimals for M / k / plain are 1 / 0 / 0 in pesos and 2 / 1 / 0
in dollars; rounding is half up on exact decimals; NULL is shown as 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spanish month abbreviations, January to December.
MONTH_LABELS = ["Ene", "Feb", "Mar", "Abr", "May", "Jun",
                "Jul", "Ago", "Sep", "Oct", "Nov", "Dic"]

# Decimals shown for (millions, thousands, units) per currency.
_DECIMALS = {"ARS": (1, 0, 0), "USD": (2, 1, 0)}
_SYMBOL = {"ARS": "$", "USD": "USD "}


def month_label(col: Column) -> Column:
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_LABELS]), col)


def money_label(col: Column, currency: str = "ARS") -> Column:
    """Compact money text of a decimal column."""
    cur = currency.upper()
    d_m, d_k, d_u = _DECIMALS[cur]
    # 30 digits keep 14 decimals in the scaled quotient, so rounding is exact.
    v = F.coalesce(col.cast("decimal(30,6)"), F.lit(0).cast("decimal(30,6)"))
    a = F.abs(v)
    body = (F.when(a >= 1_000_000,
                   F.concat(F.round(a / F.lit(1_000_000), d_m).cast("string"), F.lit("M")))
            .when(a >= 1_000,
                  F.concat(F.round(a / F.lit(1_000), d_k).cast("string"), F.lit("k")))
            .otherwise(F.round(a, d_u).cast("string")))
    sign = F.when(v < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, F.lit(_SYMBOL[cur]), body)


def label_monthly(monthly: DataFrame) -> DataFrame:
    """Monthly report with month, gross-peso and net-dollar labels."""
    return monthly.select(
        "year", "month", month_label(F.col("month")).alias("month_label"),
        money_label(F.col("gross_ars"), "ARS").alias("gross_label"),
        money_label(F.col("net_usd"), "USD").alias("net_label"))
