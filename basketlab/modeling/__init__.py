"""Training sets, the reorder classifier, evaluation metrics and unsupervised models."""
