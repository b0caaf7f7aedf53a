"""Standalone steps of the daily job, run over full tables to inspect each transformation."""
