"""Customer analytics for a web shop on Apache Spark.

The library loads and validates the shop's tables, reports on sales, scores customers by recency,
frequency and monetary value (RFM), and enriches products from an external catalogue.
"""

__version__ = "0.1.0"
