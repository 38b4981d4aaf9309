"""kassa: sales-transaction analytics on Apache Spark.

Raw payment records arrive as JSON payloads on a message broker. kassa decodes
and validates them with built-in Spark expressions, keeps running sales totals by
category, day and month, upserts transactions and totals into keyed tables,
publishes the transactions as search documents and reindexes those documents
with reformatted dates. Every job is a DataFrame plan that works the same in
batch and, where it makes sense, in Structured Streaming.
"""

__version__ = "0.1.0"
