"""Feature preprocessing, classifiers, hyperparameter tuning and model explanations."""
