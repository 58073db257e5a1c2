"""Model samples and cross-validation folds."""
