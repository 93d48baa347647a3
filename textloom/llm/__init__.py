"""Preparing text for language-model training.

Each module holds one operator as functions or classes on DataFrames, and the
job that applies it to a folder of tables.  Every job takes
``(spark, data_dir)``.  ``words`` and ``tables`` hold what several operators
share.
"""
