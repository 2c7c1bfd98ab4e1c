"""Default parameters of the helpfulness study. Operators take them as keyword arguments."""

SEED = 42
SAMPLE_SIZE = 100_000

# Minimum number of votes for a review to be labelled helpful.
MIN_HELPFUL_VOTES = 1

# Text length bins: maps each label to its inclusive lower bound in code points.
LENGTH_BINS = {
    "very_short": 0,
    "short": 50,
    "medium": 150,
    "long": 300,
    "very_long": 500,
    "extremely_long": 1000,
}

# Maps each product aspect to the keywords that count as a mention.
ASPECT_KEYWORDS = {
    "fit": ("fit", "fits"),
    "material": ("material", "fabric"),
    "sizing": ("size", "sizing"),
    "color": ("color", "colour"),
}

PRICE_TIERS = 4

# Earlier years have too few reviews for yearly aggregates.
FIRST_TREND_YEAR = 2013

# Text classifier settings.
TRAIN_WEIGHT = 0.8
TEST_WEIGHT = 0.2
VOCABULARY_SIZE = 5000
REG_PARAM = 0.01
MAX_ITERATIONS = 20
DECISION_THRESHOLD = 0.5

# Hyperparameter grids for cross-validation.
VOCABULARY_SIZE_GRID = (1000, 5000)
REG_PARAM_GRID = (0.01, 0.1, 1.0)
