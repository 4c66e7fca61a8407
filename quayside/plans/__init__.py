"""Report plans, grouped by subject."""
