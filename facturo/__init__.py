"""facturo: revenue analytics over invoice and credit-note exports, on Spark.

The library turns tax-authority invoice exports into a clean fact table,
merges customer name variants with a distributed fuzzy match, converts pesos
to dollars at monthly rates and reports gross and net revenue by period,
customer and category.  Every operator takes and returns DataFrames; nothing
is collected to the driver.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
