"""Train models and score unified events with saved models or external scorers."""
