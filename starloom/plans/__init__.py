"""Jobs over the operational tables: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` holds one ``<table>.parquet`` per operational table.  Jobs that
store tables put them in a fresh folder under the session's working root
(``spark.checkpoint.dir``).
"""
