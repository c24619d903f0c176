"""Streaming jobs that incrementally update stored tables as files arrive.

The jobs accept arbitrarily late data, so none uses a watermark. State is kept in stored tables:
each micro-batch either appends a delta layer proportional to its size or rewrites only the affected day partitions.
Results do not depend on file order, batch size, or restarts.
"""
