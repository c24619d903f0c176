"""Discover SQL report files, run them against the registry and write the formatted results.

``standard`` contains the four routine reports and ``adhoc`` contains an example ad hoc report.
"""
