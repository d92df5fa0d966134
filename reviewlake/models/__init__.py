"""Models trained on the review data."""
