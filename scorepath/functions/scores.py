"""Scoring formulas for rated items and for match results."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import floor

SCORE_DECIMALS = 9


@dataclass(frozen=True)
class Prior:
    """Bayesian prior for an item's rating: ``weight`` pseudo-ratings that average ``mean``."""

    mean: float | Column = 3.0
    weight: float = 10


@dataclass(frozen=True)
class MatchPoints:
    """Point values used to score a player in one match."""

    first_place: int = 1000
    lost_per_place: int = 10
    per_assist: int = 50
    per_kill: int = 100
    per_damage: int = 1


def score_sort_key(score: Column) -> Column:
    """Build a sort key from the score rounded to nine decimals, so equal scores tie regardless of summation order."""
    return floor(score * 10.0**SCORE_DECIMALS + 0.5)


def bayesian_average(count: Column, mean: Column, prior: Prior = Prior()) -> Column:
    """Shrink the ``mean`` of ``count`` ratings towards the prior, with stronger shrinkage for smaller counts."""
    return smoothed_mean(count * mean, count, prior)


def smoothed_mean(total: Column, count: Column, prior: Prior = Prior()) -> Column:
    """Return the Bayesian average of ``count`` values that sum to ``total``."""
    return (total + prior.weight * prior.mean) / (count + prior.weight)


def placement_score(placement: Column, points: MatchPoints = MatchPoints()) -> Column:
    """Return the score for a team's placement, with no lower or upper bound."""
    return points.first_place - points.lost_per_place * (placement.cast("long") - 1)


def match_score(
    placement: Column,
    assists: Column,
    kills: Column,
    damage: Column,
    points: MatchPoints = MatchPoints(),
) -> Column:
    """Return a player's score for one match as a long, or null if any input is null."""
    return (
        placement_score(placement, points)
        + points.per_assist * assists.cast("long")
        + points.per_kill * kills.cast("long")
        + points.per_damage * damage.cast("long")
    )
