"""Reference implementation of collaborative filtering in exact arithmetic, used to verify the Spark operators."""

import math
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction
from functools import cache

from ratingflow.settings import Neighbourhood


@cache
def _to_decimal_ratio(stars: float) -> tuple[int, int]:
    return Fraction(str(stars)).as_integer_ratio()


class BruteForce:
    def __init__(
        self, ratings: list[tuple], settings: Neighbourhood = Neighbourhood()
    ) -> None:
        self.settings = settings
        self.raters = defaultdict(dict)
        self.correlation = cache(self._correlation)
        for user, business, stars in ratings:
            if None not in (user, business, stars) and math.isfinite(stars):
                self.raters[business][user] = max(
                    stars, self.raters[business].get(user, stars)
                )

    def common(self, business_a: str, business_b: str) -> set[str]:
        return (
            self.raters.get(business_a, {}).keys()
            & self.raters.get(business_b, {}).keys()
        )

    def similarity(self, business_a: str, business_b: str) -> float:
        correlation = self.correlation(*sorted([business_a, business_b], key=str))
        return self.settings.fallback_similarity if correlation is None else correlation

    def _correlation(self, business_a: str, business_b: str) -> float | None:
        co_raters = self.common(business_a, business_b)
        if len(co_raters) < self.settings.min_co_raters:
            return None
        x, y = (
            self._centred(business, co_raters) for business in (business_a, business_b)
        )
        covariance = sum(x[user] * y[user] for user in co_raters)
        if covariance == 0:
            return None
        return float(
            covariance
            / Decimal(
                sum(d * d for d in x.values()) * sum(d * d for d in y.values())
            ).sqrt()
        )

    def _centred(self, business: str, users: set[str]) -> dict[str, int]:
        """Return each user's mean-centred rating, scaled to an integer."""
        ratios = {
            user: _to_decimal_ratio(self.raters[business][user]) for user in users
        }
        scale = math.lcm(*(denominator for _, denominator in ratios.values()))
        stars = {
            user: numerator * scale // denominator
            for user, (numerator, denominator) in ratios.items()
        }
        total = sum(stars.values())
        return {user: value * len(users) - total for user, value in stars.items()}

    def neighbours(self, user: str, business: str) -> list[tuple[str, float, float]]:
        """Return the top-k neighbours as ``(business_id, stars, weight)``, by descending weight."""
        rated = [
            (other, raters[user])
            for other, raters in self.raters.items()
            if user in raters
        ]
        similarities = [
            (other, stars, self.similarity(business, other)) for other, stars in rated
        ]
        weighted = [
            (other, stars, math.copysign(abs(s) ** self.settings.rho, s))
            for other, stars, s in similarities
        ]
        return sorted(weighted, key=lambda row: (-round(row[2], 12), row[0]))[
            : self.settings.k
        ]

    def predict(self, user: str, business: str) -> float:
        neighbours = self.neighbours(user, business)
        total_weight = sum(abs(weight) for _, _, weight in neighbours)
        if not total_weight:
            return self.settings.cold_start_stars
        return sum(stars * weight for _, stars, weight in neighbours) / total_weight
