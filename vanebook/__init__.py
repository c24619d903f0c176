"""Spark jobs for an object registry with validity periods and a weather-station feed.

``functions`` contains column expressions, ``operators`` generic DataFrame transformations, ``sources``
readers and writers, ``plans`` the batch jobs built on them, and ``streaming`` the streaming jobs.
"""

__version__ = "0.1.0"
