"""starloom: a PySpark library that builds and checks a dimensional trading warehouse.

It lands operational tables as Parquet, stages them, builds Type 1 and Type 2
dimensions, a calendar and an incrementally merged trade fact, runs the
warehouse's data-quality rules and answers the reporting questions asked of
the star schema.  Every operator is a function from DataFrames to a DataFrame
built on Spark's own expressions, so Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"
