"""Spark-native analytics for head-to-head competition results.

The library loads game results, profiles and checks them, builds per-team season features and
pairwise model matrices, trains and tunes win-probability forests with Spark MLlib, scores and checks
predictions, and resolves many elimination brackets in one job. Every operator takes and returns
DataFrames, so the work is planned by Catalyst and runs distributed.
"""

__version__ = "0.1.0"
