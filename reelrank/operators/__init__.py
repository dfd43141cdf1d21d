"""DataFrame-to-DataFrame operators: cleaning, splits, models, metrics, profiles."""
