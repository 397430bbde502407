"""Feature engineering that builds model input from examples, accounts and profiles."""
