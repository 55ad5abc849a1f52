"""Boosted-tree models on Spark MLlib: fitting, early stopping, pruning, ensembles and stacking."""
