"""Text encoders, adapters for user-supplied models, and models trained on the data."""
