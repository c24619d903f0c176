"""Batch jobs, with one package per domain.

In each package, the job modules operate on DataFrames and stored tables. ``queries`` runs them against
a folder of input tables, and ``sql`` holds the equivalent reference SQL that the tests compare against.
"""
