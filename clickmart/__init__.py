"""clickmart: e-commerce clickstream and ad-click analytics on Spark.

Batch reports over a user action log (category and session rankings, page
conversion, per-area product rankings) and ad-click analytics (fraud
blacklist, daily totals, top ads, trailing-hour minute counts), each written
as a DataFrame transformation, with Structured Streaming jobs that keep the
ad-click results up to date.
"""

__version__ = "0.1.0"
