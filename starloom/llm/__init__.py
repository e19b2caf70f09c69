"""Operators for preparing language-model training data at corpus scale.

Every operator takes and returns DataFrames. ``jobs`` applies each one to the corpus tables.
Intermediate results go to the folder named by ``spark.checkpoint.dir``.
"""
