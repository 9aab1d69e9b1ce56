"""Exceptions that a scheduler may need to distinguish from Spark errors."""


class MissingInputError(RuntimeError):
    """A required feed, table or model is missing or empty."""


class SizeLimitExceededError(RuntimeError):
    """An object, such as a vocabulary, is too large to embed in a model or query plan."""


class FutureRunError(ValueError):
    """The run date is after the extract date, so all of the run's rows would be invalid."""
