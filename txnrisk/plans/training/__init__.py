"""Fraud model training and related experiments."""
