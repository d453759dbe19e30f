"""Order allocation analytics on Spark: shortages, stock, an entity graph and acceptance runs."""

__version__ = "0.1.0"
