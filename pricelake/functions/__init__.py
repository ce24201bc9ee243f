"""Column expressions: text folding, month labels, header names and measures.

Every function here returns a :class:`pyspark.sql.Column` built from Spark's
built-in functions, so it runs on the executors' JVMs; no row passes through
Python.  Unicode NFC (city display names) calls ICU4J, which ships with Spark.
"""
