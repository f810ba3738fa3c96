"""DataFrame-in, DataFrame-out operators composing the feature, training and scoring jobs."""
