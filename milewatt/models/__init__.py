"""Statistical estimates and machine learning models."""
