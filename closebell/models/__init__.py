"""Machine learning models trained on stored prices."""
