"""Training, validation, hyperparameter search and persistence for binary classifiers."""
