"""Jobs: each reads the stored tables under a root folder and composes operators.

Every job is a function of ``(spark, root)`` returning a DataFrame, so it can
be scheduled, tested and timed the same way.
"""
