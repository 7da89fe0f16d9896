"""starmart: star-schema sales reporting on Spark.

Cleans raw order exports, keeps calendar and Type 2 customer dimensions, loads and
checks the order-line fact, and answers revenue, margin, discount, ranking and
period-over-period questions under any grouping, filter or viewer role. Every
operator is a function from DataFrames to a DataFrame built from Spark's own
expressions, so Catalyst plans, prunes and distributes the work.
"""

__version__ = "0.1.0"
