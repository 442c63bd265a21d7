"""Classifiers, fitted preprocessing, hyperparameter tuning and model explainability."""
