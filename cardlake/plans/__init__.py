"""Queries and jobs built from the operators: each takes a SparkSession and a folder."""
