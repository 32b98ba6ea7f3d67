"""Load, validate and analyse GPS trajectories with Spark."""

__version__ = "0.1.0"
