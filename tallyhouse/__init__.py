"""Tallyhouse: PySpark jobs for a retail and e-commerce data warehouse, from raw feeds to marts, reports and CRM."""

__version__ = "0.1.0"
