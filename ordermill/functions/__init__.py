"""Scalar column expressions. All use built-in Spark functions and are safe on any input string."""
