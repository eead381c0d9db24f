"""starforge: build and query a dimensional match warehouse on Spark."""

__version__ = "0.1.0"
