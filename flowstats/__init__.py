"""flowstats: clickstream, recommender, quote and word-count jobs on Spark DataFrames.

Every job is a function from DataFrames to a DataFrame (batch) or a Structured
Streaming query that lands its results in tables; see README.md.
"""

__version__ = "0.1.0"
