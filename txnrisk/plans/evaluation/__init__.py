"""Evaluation of model runs from their stored predictions."""
