"""Models trained on the landed events."""
