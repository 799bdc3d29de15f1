"""Models trained on Spark to analyze experiments and score new users."""
