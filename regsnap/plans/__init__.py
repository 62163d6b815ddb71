"""Batch jobs, with one package per subject area.

In each package, the topic modules operate on DataFrames and tables, ``jobs`` runs them on a
directory of Parquet tables, and the ``.sql`` files specify each job's output.

A job treats its data directory as read-only. Output is written to the warehouse under ``root`` or,
if no root is given, to a new directory on the cluster's shared storage.
"""
