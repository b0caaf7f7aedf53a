"""Analytical reports on landed events. Each report takes a SparkSession and a data directory."""
