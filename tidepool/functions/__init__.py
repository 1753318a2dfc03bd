"""Column functions: built-in Spark expressions composed for archive fields."""
