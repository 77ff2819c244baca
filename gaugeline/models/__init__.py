"""Models fitted to instrument readings."""
