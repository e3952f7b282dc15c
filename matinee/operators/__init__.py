"""DataFrame transformations for features, recall, similarity and ranked list maintenance."""
