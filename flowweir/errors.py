"""Custom exceptions raised by flowweir jobs."""


class InputRefused(ValueError):
    """The job's input is invalid. Retrying with the same input will not help."""


class MissingInputError(InputRefused, FileNotFoundError):
    """A required input file or directory does not exist."""


class DataQualityError(InputRefused):
    """At least one data quality check failed."""


class InsufficientSamplesError(InputRefused):
    """There are too few flows or distinct classes to train or evaluate a model."""


class LoadMismatchError(RuntimeError):
    """The loaded data does not match the expected data."""
