"""Models trained on the ratings."""
