"""Operators that prepare text, pages and embeddings for language-model training.

Each module holds one operator with its own general interface, and the job
``(spark, source_dir) -> DataFrame`` that applies it to a whole table.
"""
