"""lakeforge: a Spark-native refresh of a crawled creature catalog.

Crawled listing pages and detail documents land as a raw layer; the raw JSON
documents are flattened into a silver table, turned into a numeric gold
feature table, and used to tune, fit and serve a class-balanced multiclass
boosted-tree classifier.  Every step is a Spark DataFrame job: joins,
aggregations, windows, Structured Streaming and Arrow-batched pandas code
inside partitioned tasks where no built-in operator fits.
"""

__version__ = "0.1.0"
