"""Batch jobs that land the feeds and maintain the warehouse tables."""
