"""Models: the rankers, the factor model, the title embedding and the genre classifier."""
