"""Embedding operators. Spark partitions and shuffles; NumPy multiplies matrix blocks in each task.

Vectors are read from the ``vectors`` column. Rows without a valid vector are dropped.
"""
