"""Scoring, evaluation and training."""
