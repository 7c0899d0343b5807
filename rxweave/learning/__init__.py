"""Machine learning models trained on baskets."""
