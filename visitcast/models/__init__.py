"""Training, hyperparameter search, persistence and inference for no-show models."""
