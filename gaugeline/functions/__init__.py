"""Column expressions composed of Spark built-in functions.

The functions take column names or SQL expressions and return a ``Column``. Each builds a single
SQL expression, because every Column API call is a round trip from Python to the JVM, and hundreds
of them take longer than running a small job.
"""
