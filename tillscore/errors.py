"""Exceptions for job failures that the user can fix."""


class TillscoreError(Exception):
    """Base class for errors raised by this package."""


class MissingInputError(TillscoreError):
    """A required table, file, column or model is missing."""


class UnusableDataError(TillscoreError):
    """The input exists, but its contents are invalid for the requested operation."""


class OutputExistsError(TillscoreError):
    """The output directory contains files that this run did not write and must not delete."""
