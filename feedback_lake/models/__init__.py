"""TF-IDF features and the two linear text classifiers."""
