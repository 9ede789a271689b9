"""cairn: DataFrame jobs for task clustering, regression, card tables and message streams.

Every job is a function over Spark DataFrames. Batch jobs read Parquet, text, JSON,
JDBC or catalog tables; streaming jobs read any source that yields the message
envelope (key, value, topic, partition, offset, timestamp) or text lines.
"""

__version__ = "0.1.0"
