"""Sales analytics for a dealer network, on Spark: funnels, alerts and market profiles."""

__version__ = "0.1.0"
