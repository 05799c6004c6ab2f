"""Sales ETL and Spark-on-Kubernetes fleet analytics, as batch and streaming PySpark jobs."""

__version__ = "0.1.0"
