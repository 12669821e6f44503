"""Query plan helpers that mitigate data skew: sliced windows, salted joins and checkpoints."""
