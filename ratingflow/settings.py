"""Hyperparameters and default values for the predictors."""

from dataclasses import dataclass

# Cold-start defaults for unknown users and businesses.
DEFAULT_REVIEW_COUNT = 0
DEFAULT_STARS = 2.5

# Weight of the tree model in the hybrid score; collaborative filtering gets the remaining weight.
MODEL_BLEND_WEIGHT = 0.9

# Default length of a recommendation list.
DEFAULT_TOP_N = 10

# Values equal to this many decimal places rank as ties, so floating-point error does not affect the order.
WEIGHT_DECIMALS = 12
SCORE_DECIMALS = 9


@dataclass(frozen=True)
class Neighbourhood:
    """Neighbour weighting and selection parameters for collaborative filtering.

    Attributes:
        min_co_raters: Minimum number of co-raters required to use the correlation between two businesses.
        fallback_similarity: Similarity of a pair with too few co-raters or zero covariance.
        rho: Case amplification exponent. A weight is the similarity raised to this power, preserving its sign.
        k: Maximum number of neighbours per prediction.
        cold_start_stars: Prediction for a request with no neighbours.
    """

    min_co_raters: int = 10
    fallback_similarity: float = 0.5
    rho: float = 3
    k: int = 100
    cold_start_stars: float = DEFAULT_STARS

    def __post_init__(self) -> None:
        if self.min_co_raters < 2:
            raise ValueError(
                "min_co_raters must be at least 2: one rater gives no correlation"
            )
        if self.k < 1 or self.rho <= 0:
            raise ValueError("k and rho must be positive")


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for gradient-boosted trees with squared-error loss.

    Attributes:
        trees: Number of trees.
        depth: Maximum tree depth.
        step: Learning rate.
        bins: Maximum number of bins per feature; trees split at bin boundaries.
        seed: Random seed for training.
    """

    trees: int = 100
    depth: int = 5
    step: float = 0.1
    bins: int = 32
    seed: int = 42

    def __post_init__(self) -> None:
        if self.trees < 1 or self.depth < 1 or self.bins < 2:
            raise ValueError("boosting needs at least one tree, one level and two bins")
        if not 0 < self.step <= 1:
            raise ValueError("step must be above 0 and at most 1")


@dataclass(frozen=True)
class Factorisation:
    """Hyperparameters for the ALS latent factor model.

    Attributes:
        rank: Number of latent factors per user and business.
        iterations: Number of alternating least squares iterations.
        penalty: Regularisation parameter for the factors, scaled by the number of ratings.
        bias_sweeps: Number of iterations used to estimate the biases before fitting the factors.
        bias_damping: Shrinkage of the biases towards zero, as a pseudo-count of ratings.
        seed: Random seed for factor initialisation.
    """

    rank: int = 10
    iterations: int = 8
    penalty: float = 0.3
    bias_sweeps: int = 2
    bias_damping: float = 4
    seed: int = 42

    def __post_init__(self) -> None:
        if self.rank < 1 or self.iterations < 1 or self.penalty <= 0:
            raise ValueError("rank, iterations and penalty must be positive")
