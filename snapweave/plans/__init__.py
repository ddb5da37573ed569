"""Queries and jobs: each function takes a SparkSession and a tables folder."""
