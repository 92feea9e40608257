"""Boosted-tree classifiers: scoring, distributed training and parameter search."""
