"""Exceptions for errors that callers can act on."""


class GrainmillError(Exception):
    """Base class for errors that the CLI reports without a stack trace."""


class MissingInputError(GrainmillError, FileNotFoundError):
    """A table, model or other input was not found at the specified path."""


class UnusableDataError(GrainmillError, ValueError):
    """The input is readable but does not meet the job's requirements."""


class ConfigurationError(GrainmillError, ValueError):
    """A setting, argument or rule definition is invalid."""
