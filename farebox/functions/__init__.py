"""Column expressions: text, dates, numbers, fingerprints and display text.

Everything here returns a :class:`pyspark.sql.Column` built from Spark's
built-in functions, so it runs inside whole-stage code generation.
"""
