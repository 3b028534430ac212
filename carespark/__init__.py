"""Healthcare data jobs on Apache Spark: clinical records, imaging, pharmacy stock and genomics."""

__version__ = "0.1.0"
