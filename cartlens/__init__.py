"""cartlens: retail basket analytics on Apache Spark.

Reads till logs (one basket per text line) and structured receipt exports and
computes monthly item sales, best sellers, revenue from a price list, item and
pair frequencies, association rules, frequent itemsets, approximate summaries,
data-quality reports, report files and streaming aggregates.  Every operator is
a lazy function from DataFrames to a DataFrame built from Spark's own
expressions, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
