"""Stock transfer planning on Spark: which lot should move to which branch, and how much of it."""

__version__ = "0.1.0"
