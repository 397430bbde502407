"""Model training, validation, explanation and scoring, built on MLlib.

The classifiers estimate the probability that an example's target exceeds 0.5, not the target itself;
`regression` predicts the target. Features use a lead's full history and standard folds allow the same lead in
both the training and validation sets, so validation scores are optimistic for new borrowers. Use lead-grouped
folds and profile snapshots to avoid this leakage.
"""
