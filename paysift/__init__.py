"""Clean, audit and profile large payment-transaction batches with Spark DataFrames."""

__version__ = "0.1.0"
