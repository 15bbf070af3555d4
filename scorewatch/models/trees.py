"""Gradient-boosted regression trees and their two stopping criteria."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorewatch.errors import NoUsableDataError
from scorewatch.models.boosting import Booster, Round, TreeSettings, prepare_boosting
from scorewatch.models.portable import PortableModel
from scorewatch.spec import FeatureSpec


def train_gbt(
    training: DataFrame, spec: FeatureSpec, settings: TreeSettings
) -> PortableModel:
    """Fit boosted trees to labelled rows, using median and mode imputation and one-hot encoding."""
    booster = prepare_boosting(training, spec)
    return booster.model(boost_until_noise(booster, settings))


def boost_until_noise(booster: Booster, settings: TreeSettings) -> list[Round]:
    """Return the rounds up to and including the first with signal below ``settings.least_signal``.

    This criterion does not require a validation set.
    """
    rounds = []
    for boosting_round in booster.rounds(settings):
        rounds.append(boosting_round)
        if boosting_round.signal < settings.least_signal:
            break
    return rounds


def boost_with_early_stopping(
    booster: Booster, settings: TreeSettings, patience: int
) -> tuple[list[Round], int]:
    """Boost until validation RMSE has not improved for ``patience`` consecutive rounds.

    Returns the completed rounds and the 1-based index of the earliest round with the lowest RMSE.
    """
    rounds, best_round = [], 1
    for boosting_round in booster.rounds(settings):
        if boosting_round.validation_rmse is None:
            raise NoUsableDataError("Early stopping needs validation rows")
        rounds.append(boosting_round)
        if boosting_round.validation_rmse < rounds[best_round - 1].validation_rmse:
            best_round = len(rounds)
        elif len(rounds) - best_round == patience:
            break
    return rounds, best_round
