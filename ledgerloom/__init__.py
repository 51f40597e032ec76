"""Import bank and card exports into one ledger and analyse it with Spark.

``functions`` contains column expressions, ``operators`` and ``learning`` contain DataFrame
transformations, ``sources`` reads and writes files, ``plans`` and ``streaming`` compose those into
batch and streaming jobs, and ``queries`` runs each of them on a directory of Parquet tables.
"""

__version__ = "0.2.0"
