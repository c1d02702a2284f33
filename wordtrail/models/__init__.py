"""Models trained on check events: the recommender and smaller related models."""
