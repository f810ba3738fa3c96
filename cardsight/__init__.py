"""cardsight: feature engineering for keyed card-payment events on Apache Spark.

Batch tables and message streams become per-card sequence, distance and
rolling-window features; the features are validated, profiled, stored in
partitioned feature tables, joined point-in-time into training sets, and used
to train, evaluate and apply a fraud classifier. Every step is a
DataFrame-in, DataFrame-out function built from Spark's DataFrame, SQL,
Structured Streaming and MLlib APIs.
"""

__all__ = ["session", "schemas", "functions", "operators", "sources", "plans", "streaming"]
