"""Spark jobs that explain and predict which product reviews shoppers find helpful.

``functions`` provides column expressions, ``sources`` reads and writes tables, ``operators`` and ``models``
provide DataFrame transformations, ``streaming`` updates results incrementally, and ``plans`` composes them into
jobs that take a SparkSession and a data directory. ``stores`` manages mutable review tables, and ``runtime``
provides shared session utilities.
"""

__version__ = "0.1.0"
