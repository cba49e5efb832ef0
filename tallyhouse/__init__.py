"""A Spark banking data warehouse: builds validated tables, reports and alerts from landing files."""

__version__ = "0.1.0"
