"""churnwise: retail customer-churn analytics on Apache Spark.

Loads raw purchase lines and customer profiles into date-partitioned tables,
computes per-customer recency, frequency, spend and variety features with a
churn label, trains and prunes a classification tree with Spark MLlib,
scores customers in bulk, and turns predictions into exports, greetings and
segment reports. Every step is a DataFrame-in, DataFrame-out function.
"""

__version__ = "0.1.0"
