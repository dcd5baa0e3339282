"""Predefined queries over a dataset directory, each a function of ``(spark, data_dir)``.

A query passes the dataset's tables (see ``sources.dataset``) to a plan, job or stream. Queries that
write data use a temporary lake under the shared scratch directory and return the written data.
"""
