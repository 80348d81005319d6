"""Database access auditing, query-plan triage and host-migration planning on Apache Spark."""

__version__ = "0.1.0"
