"""Curation, reporting and intrusion detection for labelled network flows on Apache Spark."""

__version__ = "0.1.0"
