"""fleetlens: equipment-reliability analytics for a fleet of water pumps on Apache Spark.

Every operator is a plain function from DataFrames to a DataFrame, so Catalyst sees one
logical plan per query and can prune columns, push filters into the Parquet scans and
pick join strategies itself. Jobs in :mod:`fleetlens.plans.jobs` wire the operators to
tables stored as Parquet files.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
