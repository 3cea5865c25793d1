"""Pure-Python reference implementations of the built-in queries for small datasets: one method each, independent of the SQL."""

import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from datetime import date, datetime, timedelta
from itertools import combinations_with_replacement, product
from statistics import fmean

import pyarrow.parquet as pq

from ratingflow.settings import Neighbourhood
from ratingflow.sources.tables import SCHEMAS, table_path
from tests.brute_force import BruteForce


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def group_rows_by(rows: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def mean_or_default(values: Iterable[float]) -> float:
    return fmean(list(values) or [2.5])


def compute_error_metrics(errors: list[float]) -> tuple[int, float, float]:
    """Return the count, RMSE and MAE of the prediction errors."""
    return (
        len(errors),
        math.sqrt(fmean(error**2 for error in errors)),
        fmean(map(abs, errors)),
    )


def rank_top_n(
    scores: dict[str, float], decimals: int, count: int
) -> list[tuple[int, str, float]]:
    ranked = sorted(
        scores, key=lambda entity_id: (-round(scores[entity_id], decimals), entity_id)
    )
    return [
        (rank, entity_id, scores[entity_id])
        for rank, entity_id in enumerate(ranked[:count], start=1)
    ]


def get_week_start(timestamp: datetime) -> date:
    return timestamp.date() - timedelta(timestamp.weekday())


class ReferenceQueries:
    def __init__(self, data_dir: str) -> None:
        self.tables = {
            name: [
                tuple(row.values())
                for row in pq.read_table(table_path(data_dir, name)).to_pylist()
            ]
            for name in SCHEMAS
        }
        self.cf = BruteForce(self.tables["ratings"])
        self.raters = dict(self.cf.raters)
        self.cells = [
            (user, item, stars)
            for item, raters in self.raters.items()
            for user, stars in raters.items()
        ]
        self.by_user = BruteForce(
            [(item, user, stars) for user, item, stars in self.cells]
        )
        self.histories = dict(self.by_user.raters)
        self.requests = [row[:3] for row in self.tables["requests"]]
        self.labelled = [
            row[1:4] for row in self.tables["requests"] if is_finite(row[3])
        ]
        self.events = {
            (
                rated_at,
                event_id,
                user,
                item,
                stars if event_type == "rate" else None,
                received_at,
            )
            for event_id, user, item, stars, event_type, rated_at, received_at in self.tables[
                "rating_events"
            ]
            if None not in (user, item, rated_at)
            and (event_type == "withdraw" or event_type == "rate" and is_finite(stars))
        }
        self.reviews = [event[2:] for event in self.events if event[4] is not None]

    def _mean(self, item: str) -> float:
        return mean_or_default(self.raters.get(item, {}).values())

    def _positive(self, model: BruteForce, entity_id: str) -> dict[str, float]:
        return {
            other: s
            for other in model.raters
            if other != entity_id
            and (s := model.correlation(entity_id, other) or 0) > 0
        }

    def predict_centred_cf(self) -> Iterator[tuple]:
        for request, user, item in self.requests:
            neighbours = self.cf.neighbours(user, item)
            weighted_deviation = sum(
                w * (stars - self._mean(other)) for other, stars, w in neighbours
            )
            total_weight = sum(abs(w) for _, _, w in neighbours) or 1
            yield request, user, item, min(
                5, max(1, self._mean(item) + weighted_deviation / total_weight)
            )

    def predict_user_cf(self) -> Iterator[tuple]:
        for request, user, item in self.requests:
            raters = self.raters.get(item, {})
            peers = rank_top_n(
                {
                    p: s**3
                    for p, s in self._positive(self.by_user, user).items()
                    if p in raters
                },
                12,
                100,
            )
            weighted_sum = sum(w * raters[peer] for _, peer, w in peers)
            total_weight = sum(w for _, _, w in peers)
            yield request, user, item, (
                weighted_sum / total_weight if peers else self._mean(item)
            ), len(peers)

    def predict_bias_baseline(self) -> Iterator[tuple]:
        mean = fmean(stars for _, _, stars in self.cells)
        user_biases = {}

        def compute_biases(ratings_by_entity: dict, other_biases: dict) -> dict:
            return {
                entity_id: sum(
                    stars - mean - other_biases.get(other, 0)
                    for other, stars in ratings.items()
                )
                / (10 + len(ratings))
                for entity_id, ratings in ratings_by_entity.items()
            }

        for _ in range(10):
            item_biases = compute_biases(self.raters, user_biases)
            user_biases = compute_biases(self.histories, item_biases)
        for request, user, item in self.requests:
            yield request, user_biases.get(user, 0), item_biases.get(
                item, 0
            ), mean + user_biases.get(user, 0) + item_biases.get(item, 0)

    def neighbour_ratings(self) -> list[tuple]:
        return [
            (request, *rating)
            for request, user, _ in self.requests
            for rating in self.histories.get(user, {}).items()
        ]

    def neighbour_candidates(self) -> list[tuple]:
        return [row[:2] for row in self.neighbour_ratings()]

    def requested_weights(self) -> Iterator[tuple]:
        requested = [
            (user, item) for _, user, item in self.requests if item is not None
        ]
        for a, b in {
            tuple(sorted([item, other]))
            for user, item in requested
            for other in self.histories.get(user, ())
        }:
            yield a, b, len(self.cf.common(a, b)), self.cf.similarity(
                a, b
            ), self.cf.similarity(a, b) ** 3

    def co_rated_means(self) -> Iterator[tuple]:
        for pair in combinations_with_replacement(sorted(self.raters), 2):
            if len(users := self.cf.common(*pair)) >= 10:
                yield *pair, len(users), *[
                    fmean(self.raters[item][user] for user in users) for item in pair
                ]

    def common_raters(self) -> list[tuple]:
        return [
            (a, b, 0, sorted(self.cf.common(a, b)))
            for a, b, *_ in self.co_rated_means()
            if a < b
        ]

    def co_ratings(self) -> Iterator[tuple]:
        for a, b, count, mean_a, mean_b in self.co_rated_means():
            for user in self.cf.common(a, b) if a < b else ():
                x, y = self.raters[a][user], self.raters[b][user]
                yield a, b, user, count, x, y, x - mean_a, y - mean_b

    def centre_ratings(self) -> Iterator[tuple]:
        for pair, rows in group_rows_by(self.co_ratings(), lambda row: row[:2]).items():
            *_, xs, ys = zip(*rows)
            yield *pair, sum(x * y for x, y in zip(xs, ys)), math.hypot(
                *xs
            ), math.hypot(*ys)

    def business_centrality(self) -> list[tuple]:
        graph = {
            item: neighbours
            for item in self.raters
            if (neighbours := self._positive(self.cf, item))
        }
        out_weights = {
            item: sum(s**3 for s in neighbours.values())
            for item, neighbours in graph.items()
        }
        ranks = dict.fromkeys(graph, 1 / len(graph))
        for _ in range(20):
            ranks = {
                item: 0.15 / len(graph)
                + 0.85
                * sum(
                    ranks[other] * s**3 / out_weights[other]
                    for other, s in neighbours.items()
                )
                for item, neighbours in graph.items()
            }
        return [(item, len(graph[item]), rank) for item, rank in ranks.items()]

    def evaluate_predictors(self) -> Iterator[tuple]:
        predictors = {
            "item_cf": self.cf.predict,
            "user_mean": BruteForce(
                self.cells, Neighbourhood(min_co_raters=10**9)
            ).predict,
            "business_mean": lambda user, item: self._mean(item),
            "global_mean": lambda user, item: fmean(
                stars for _, _, stars in self.cells
            ),
        }
        for name, predict in predictors.items():
            errors = [
                predict(user, item) - stars for user, item, stars in self.labelled
            ]
            yield name, *compute_error_metrics(errors), fmean(errors)

    def cf_error_by_segment(self) -> Iterator[tuple]:
        def get_segment(row: tuple) -> tuple:
            degrees = len(self.histories.get(row[0], ())), len(
                self.raters.get(row[1], ())
            )
            return tuple(
                ["0", "1-9", "10-100", "101+"][
                    (degree > 0) + (degree > 9) + (degree > 100)
                ]
                for degree in degrees
            )

        for segment, rows in group_rows_by(self.labelled, get_segment).items():
            correlated_count = sum(
                any(self.cf.correlation(b, o) for o, _, _ in self.cf.neighbours(u, b))
                for u, b, _ in rows
            )
            below_one_count = sum(
                round(self.cf.predict(user, item), 9) < 1 for user, item, _ in rows
            )
            count, rmse, _ = compute_error_metrics(
                [self.cf.predict(user, item) - stars for user, item, stars in rows]
            )
            yield *segment, count, correlated_count, below_one_count, rmse

    def ranking_quality(self) -> Iterator[tuple]:
        for user, stars in BruteForce(
            [(item, user, stars) for user, item, stars in self.labelled]
        ).raters.items():
            top_items = rank_top_n(
                {item: self.cf.predict(user, item) for item in stars}, 9, 10
            )
            hit_ranks, relevant_count = [
                rank for rank, item, _ in top_items if stars[item] >= 4
            ], sum(s >= 4 for s in stars.values())
            dcg, ideal_dcg = (
                sum(1 / math.log2(r + 1) for r in ranks)
                for ranks in (hit_ranks, range(1, min(relevant_count, 10) + 1))
            )
            if len(stars) > 1:
                yield user, len(stars), relevant_count, len(hit_ranks) / len(
                    top_items
                ), (dcg / ideal_dcg if relevant_count else None)

    def tune_neighbourhood(self) -> Iterator[tuple]:
        for min_co_raters in (5, 10, 20):
            model = BruteForce(self.cells)
            for rho, k in product((1, 2, 3), (20, 50, 100)):
                model.settings = Neighbourhood(min_co_raters, rho=rho, k=k)
                yield min_co_raters, rho, k, *compute_error_metrics(
                    [model.predict(user, item) - s for user, item, s in self.labelled]
                )

    def cross_validate_cf(self) -> Iterator[tuple]:
        for fold, held_out in group_rows_by(
            self.cells, lambda cell: zlib.crc32(",".join(cell[:2]).encode()) % 5
        ).items():
            model = BruteForce(set(self.cells) - set(held_out))
            yield fold, *compute_error_metrics(
                [model.predict(user, item) - stars for user, item, stars in held_out]
            )

    def leave_one_out_cf(self) -> Iterator[tuple]:
        for cell in self.cells:
            model = BruteForce([other for other in self.cells if other is not cell])
            yield *cell, model.predict(*cell[:2]), len(model.neighbours(*cell[:2]))

    def weekly_backtest_cf(self) -> Iterator[tuple]:
        for week, reviews in group_rows_by(
            self.reviews, lambda review: get_week_start(review[3])
        ).items():
            matrix = {(user, item): stars for user, item, stars in self.cells}
            matrix |= {
                (u, b): stars
                for _, _, u, b, stars, received_at in sorted(self.events)
                if received_at.date() < week
            }
            models = self.cf, BruteForce(
                [(*pair, stars) for pair, stars in matrix.items()]
            )
            yield week, len(reviews), *[
                compute_error_metrics([m.predict(u, b) - s for u, b, s, _ in reviews])[
                    1
                ]
                for m in models
            ]

    def similar_businesses(self) -> Iterator[tuple]:
        for item in self.raters:
            for rank, other, similarity in rank_top_n(
                self._positive(self.cf, item), 12, 10
            ):
                yield item, rank, other, len(self.cf.common(item, other)), similarity

    def _candidates(self) -> set[tuple[str, str]]:
        candidates = {
            (user, other)
            for item, _, other, _, _ in self.similar_businesses()
            for user in self.raters[item]
        }
        return candidates - {cell[:2] for cell in self.cells}

    def recommend_businesses(self) -> Iterator[tuple]:
        for user, pairs in group_rows_by(
            self._candidates(), lambda pair: pair[0]
        ).items():
            yield from (
                (user, *entry)
                for entry in rank_top_n(
                    {b: self.cf.predict(user, b) for _, b in pairs}, 9, 10
                )
            )

    def business_audiences(self) -> Iterator[tuple]:
        for item, pairs in group_rows_by(
            self._candidates(), lambda pair: pair[1]
        ).items():
            yield from (
                (item, *entry)
                for entry in rank_top_n(
                    {u: self.cf.predict(u, item) for u, _ in pairs}, 9, 100
                )
            )

    def recommendation_exposure(self) -> Iterator[tuple]:
        exposures = Counter(item for _, _, item, _ in self.recommend_businesses())
        for bucket, items in group_rows_by(
            self.raters, lambda item: 10 ** int(math.log10(len(self.raters[item])))
        ).items():
            exposure_count = sum(exposures[item] for item in items)
            rating_count = sum(len(self.raters[item]) for item in items)
            yield bucket, len(items), len(
                exposures.keys() & items
            ), exposure_count, exposure_count / exposures.total(), rating_count / len(
                self.cells
            )

    def _valid_profiles(self, entity_type: str) -> dict[str, list[tuple]]:
        rows = sorted(self.tables[f"{entity_type}_profiles"])
        return group_rows_by(
            (row for row in rows if row[2] is not None and is_finite(row[3])),
            lambda row: row[1],
        )

    def popular_by_city(self) -> Iterator[tuple]:
        profiles = self._valid_profiles("business")
        eligible = [
            item
            for item, raters in self.raters.items()
            if len(raters) >= 10 and item in profiles
        ]
        for city, items in group_rows_by(
            eligible, lambda item: (profiles[item][-1][5] or "").lower().strip(" ")
        ).items():
            items.sort(
                key=lambda item: (
                    -round(self._mean(item), 9),
                    -len(self.raters[item]),
                    item,
                )
            )
            for rank, item in enumerate(items[:10] if city else [], start=1):
                yield city, rank, item, len(self.raters[item]), self._mean(item)

    def profile_audit(self) -> Iterator[tuple]:
        for entity_type, ratings_by_entity in (
            ("user", self.histories),
            ("business", self.raters),
        ):
            profile_ids = {row[1] for row in self.tables[f"{entity_type}_profiles"]} - {
                None
            }
            profiles = self._valid_profiles(entity_type)
            for entity_id in profile_ids | ratings_by_entity.keys():
                rating_count, valid_rows = (
                    len(ratings_by_entity.get(entity_id, ())),
                    profiles[entity_id],
                )
                problems = {
                    "missing": entity_id not in profile_ids,
                    "invalid": entity_id in profile_ids and not valid_rows,
                    "conflicting": len({row[2:4] for row in valid_rows}) > 1,
                    "unrated": valid_rows and not rating_count,
                    "undercount": valid_rows and valid_rows[-1][2] < rating_count,
                }
                yield from (
                    (entity_type, entity_id, problem, rating_count)
                    for problem, applies in problems.items()
                    if applies
                )

    def rating_matrix_summary(self) -> Iterator[tuple]:
        density = len(self.cells) / len(self.histories) / len(self.raters)
        for entity_type, ratings_by_entity in (
            ("user", self.histories),
            ("business", self.raters),
        ):
            degrees = sorted(map(len, ratings_by_entity.values()))
            percentiles = [
                degrees[math.ceil(len(degrees) * percent / 100) - 1]
                for percent in (50, 99, 100)
            ]
            tail_counts = sum(degree < 10 for degree in degrees), sum(
                degree > 100 for degree in degrees
            )
            yield entity_type, len(degrees), len(
                self.cells
            ), density, *percentiles, *tail_counts, sum(
                math.comb(d, 2) for d in degrees
            )

    def request_features_as_of(self) -> Iterator[tuple]:
        for request, *pair, _, requested_at in self.tables["requests"]:
            prior_reviews = [
                review
                for review in self.reviews
                if requested_at and review[3] < requested_at
            ]
            user_stars, item_stars = (
                [review[2] for review in prior_reviews if review[i] == pair[i]]
                for i in (0, 1)
            )
            yield request, len(user_stars), mean_or_default(user_stars), len(
                item_stars
            ), mean_or_default(item_stars)

    def _after_events(self, last_week: date = date.max) -> BruteForce:
        matrix = {(user, item): stars for user, item, stars in self.cells}
        matrix |= {
            (u, b): stars
            for _, _, u, b, stars, received_at in sorted(self.events)
            if get_week_start(received_at) <= last_week
        }
        return BruteForce([(*pair, stars) for pair, stars in matrix.items()])

    def stream_item_similarity(self) -> Iterator[tuple]:
        model = self._after_events()
        for pair in combinations_with_replacement(sorted(model.raters), 2):
            if len(model.common(*pair)) >= 10:
                yield *pair, len(model.common(*pair)), model.similarity(
                    *pair
                ), model.similarity(*pair) ** 3

    def refresh_similarity(self) -> Iterator[tuple]:
        models = self.cf, self._after_events()
        for pair in combinations_with_replacement(
            sorted(self.raters | models[1].raters), 2
        ):
            (old_count, old_sim), (new_count, new_sim) = (
                (len(m.common(*pair)), m.similarity(*pair)) for m in models
            )
            if max(old_count, new_count) >= 10 and (
                old_count != new_count or abs(old_sim - new_sim) > 1e-6
            ):
                yield *pair, old_count, new_count, old_sim, new_sim

    def refresh_predictions(self) -> Iterator[tuple]:
        models = self.cf, self._after_events()
        for request, *pair in self.requests:
            old_prediction, new_prediction = (model.predict(*pair) for model in models)
            if abs(old_prediction - new_prediction) > 1e-6:
                yield request, *pair, old_prediction, new_prediction

    def stale_predictions(self) -> Iterator[tuple]:
        old_model = self.cf
        new_model = self._after_events()
        for request, user, item in self.requests:
            old_ratings, new_ratings = (
                {b: raters[user] for b, raters in m.raters.items() if user in raters}
                for m in (old_model, new_model)
            )
            rating_changes = sum(
                old_ratings.get(other) != new_ratings.get(other)
                for other in old_ratings | new_ratings
            )
            similarity_changes = sum(
                abs(
                    old_model.similarity(item, other)
                    - new_model.similarity(item, other)
                )
                > 1e-6
                for other in new_ratings
            )
            if rating_changes or similarity_changes:
                yield request, user, item, rating_changes, similarity_changes

    def weekly_update_job(self) -> Iterator[tuple]:
        latest_model = self._after_events()
        for week, requests in group_rows_by(
            self.tables["requests"], lambda row: row[4] and get_week_start(row[4])
        ).items():
            weekly_model = self._after_events(week or date.min)
            yield from (
                (
                    *row[:3],
                    week,
                    weekly_model.predict(*row[1:3]),
                    latest_model.predict(*row[1:3]),
                )
                for row in requests
            )

    def split_dataset_job(self) -> Iterator[tuple]:
        valid_cells = sorted(
            cell
            for cell in self.cells
            if all(
                entity_id and not {*entity_id} & {*",\r\n"} for entity_id in cell[:2]
            )
        )
        user_profiles, item_profiles = (
            self._valid_profiles(entity_type) for entity_type in ("user", "business")
        )
        folds = {
            (u, b): zlib.crc32(f"{u},{b}".encode()) % 5
            for u, b, _ in valid_cells
            if u in user_profiles and b in item_profiles
        }
        training_users = {user for (user, _), fold in folds.items() if fold}
        row_numbers = iter(range(len(valid_cells)))
        for user, item, stars in valid_cells:
            if folds.get((user, item)) == 0 and user in training_users:
                yield user, item, stars, "held_out", next(row_numbers)
            else:
                yield user, item, stars, (
                    "training" if (user, item) in folds else "no_profile"
                ), None
