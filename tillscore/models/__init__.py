"""Training, tuning, persistence and explainability for customer segmentation models and risk classifiers."""
