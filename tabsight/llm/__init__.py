"""Operators that prepare text corpora for language-model training.

Each module holds one operator as functions from DataFrames to DataFrames, and a
job of ``(spark, base_dir)`` that applies it to a whole table. Work on text runs
in Arrow batches with NumPy; Spark partitions, shuffles and joins the rows.
"""
