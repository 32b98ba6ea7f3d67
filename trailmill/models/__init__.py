"""Models trained on trajectory data."""
