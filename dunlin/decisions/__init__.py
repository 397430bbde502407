"""Action selection, allocation and ROI estimation based on success probabilities and action costs."""
