"""Default settings shared by all jobs. Callers can override them."""

# Random seed for all splits, sampling and model initialization.
SEED = 12345

# Fraction of the ratings used for training; the rest is held out.
TRAIN_FRACTION = 0.7

# Number of candidates per recall source, and number of movies per published list.
NUM_CANDIDATES = 100
NUM_RECOMMENDATIONS = 10

# Dimensions of the title embedding.
TITLE_VECTOR_SIZE = 3

# Ridge ranker hyperparameters.
RIDGE_REG_PARAM = 0.3
RIDGE_MAX_ITERATIONS = 10

# Factor model hyperparameters.
FACTOR_RANK = 50
FACTOR_ITERATIONS = 5
FACTOR_REG_PARAM = 0.01
