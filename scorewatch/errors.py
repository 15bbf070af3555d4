"""Exceptions that jobs raise to report failures to the scheduler."""


class ScorewatchError(Exception):
    """Base class for errors caused by data or configuration rather than by a bug."""


class SchemaError(ScorewatchError, ValueError):
    """Required columns are missing or have the wrong types."""


class NoUsableDataError(ScorewatchError, ValueError):
    """There are no usable rows or values to train on."""


class ModelNotFoundError(ScorewatchError, ValueError):
    """The experiment does not exist, or none of its runs has a model."""


class TooLargeError(ScorewatchError, ValueError):
    """An object that must fit in a single process, such as a model, exceeds its size limit."""


class DriftError(ScorewatchError, RuntimeError):
    """Prediction drift from the baseline exceeds the configured limits."""
