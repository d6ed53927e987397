"""Drug safety tables and analyses from clinical-trial registry data, built on Apache Spark."""

__version__ = "0.1.0"
