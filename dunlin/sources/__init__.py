"""Input loading and validation, and result storage."""
