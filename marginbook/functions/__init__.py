"""Column expressions for cell parsing, report row classification, monetary measures and aggregates.

Longer expressions are written in Spark SQL and take column names. This needs a single JVM call,
whereas building the same expression from Column operators takes dozens.
"""
