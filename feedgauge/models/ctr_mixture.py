"""Measure how far an experiment polarized its users, by fitting two camps to each group.

A ranker that pleases some users and annoys others can leave the mean CTR unchanged. A mixture of two
binomials shows the two like rates and how many users have each.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from feedgauge.functions.measures import sums
from feedgauge.operators.experiments.units import tally
from feedgauge.operators.reshape import create_literal_df
from feedgauge.runtime import checkpoint


class MixtureComponent(NamedTuple):
    """A share of a group's users who like posts at one rate."""

    user_share: float
    like_rate: float


ComponentPair = tuple[MixtureComponent, MixtureComponent]

INITIAL_COMPONENTS = (MixtureComponent(0.5, 0.1), MixtureComponent(0.5, 0.3))
EM_ITERATIONS = 25

_CTR_BOUNDS = (0.000001, 0.999999)
# A camp with fewer members than this says nothing about its rate.
_MEMBERSHIP_EPSILON = 1e-9


def fit_ctr_mixture(
    units: DataFrame,
    groups: Sequence[int],
    start: ComponentPair = INITIAL_COMPONENTS,
    iterations: int = EM_ITERATIONS,
) -> DataFrame:
    """Fit each group's viewers by expectation-maximization: two rows per group that has viewers.

    Likes are capped at views. The units are read once; each iteration is one aggregate over their
    `tally` that returns a row per group.
    """
    viewers = units.filter(F.col("exp_group").isin(*groups) & (F.col("views") > 0))
    cells = checkpoint(tally(viewers.withColumn("likes", F.least("likes", "views"))))
    fits = dict.fromkeys(groups, start)
    memberships = _membership_totals()
    for _ in range(iterations):
        totals = (
            cells.withColumn("log_odds", _log_odds(fits))
            .groupBy("exp_group")
            .agg(*memberships)
            .collect()
        )
        fits |= {
            row.exp_group: _update_components(fits[row.exp_group], row)
            for row in totals
        }
    camps = [
        {"exp_group": group, "camp": number, **camp._asdict()}
        for group, fit in fits.items()
        for number, camp in enumerate(fit, start=1)
    ]
    return (
        create_literal_df(units.sparkSession, camps)
        .join(cells.groupBy("exp_group").agg(*sums("users")), "exp_group")
        .select("exp_group", "camp", "users", *MixtureComponent._fields)
    )


def _log_odds(fits: Mapping[int, ComponentPair]) -> Column:
    """The log odds that a unit belongs to the first camp. Logarithms keep tiny likelihoods apart."""

    def logarithms(camp: MixtureComponent) -> tuple[float, float, float]:
        share = math.log(camp.user_share) if camp.user_share else -math.inf
        return share, math.log(camp.like_rate), math.log1p(-camp.like_rate)

    entries = []
    for group, (first, second) in fits.items():
        entries += [
            F.lit(group),
            F.lit([a - b for a, b in zip(logarithms(first), logarithms(second))]),
        ]
    # In a map, the numbers stay out of the generated code, which is then compiled only once.
    terms = F.create_map(entries)[F.col("exp_group")]
    return (
        terms[0]
        + terms[1] * F.col("likes")
        + terms[2] * (F.col("views") - F.col("likes"))
    )


def _membership_totals() -> list[Column]:
    """Aggregates: all ``users``, and per camp the users, likes and views weighted by membership."""
    camps = []
    for against in (-F.col("log_odds"), F.col("log_odds")):
        members = F.col("users") / (1 + F.exp(against))
        camps.append(
            F.array(
                [
                    F.sum(members * amount)
                    for amount in (1, F.col("likes"), F.col("views"))
                ]
            )
        )
    return [*sums("users"), F.array(camps).alias("camps")]


def _update_components(fit: ComponentPair, totals: Row) -> ComponentPair:
    lowest, highest = _CTR_BOUNDS
    camps = []
    for camp, (members, likes, views) in zip(fit, totals.camps):
        rate = (
            camp.like_rate
            if members < _MEMBERSHIP_EPSILON
            else min(max(likes / views, lowest), highest)
        )
        camps.append(MixtureComponent(members / totals.users, rate))
    return tuple(camps)
