"""Training, evaluation and persistence of point spread models."""
