"""chorus: customer feedback analytics on Spark.

Loads channel exports into one validated, de-duplicated feedback store,
labels items with sentiment, topic, keywords and a summary, and computes
trends, spike alerts, rankings and dashboard datasets as DataFrame jobs.
"""

__version__ = "0.1.0"
