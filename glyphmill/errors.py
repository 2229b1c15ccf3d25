"""Exceptions that fail a job. Invalid rows never raise: they produce an error value or are quarantined."""


class GlyphmillError(Exception):
    """Base class for all exceptions that the library raises explicitly."""


class SettingsError(GlyphmillError, ValueError):
    """A setting is unknown or out of range."""


class MalformedModelError(GlyphmillError, ValueError):
    """A model's layers and tensors are inconsistent."""


class NotFoundError(GlyphmillError, LookupError):
    """A required model, experiment, run or stored table does not exist."""


class InvalidDataError(GlyphmillError, ValueError):
    """An entire input is unusable, such as a malformed baseline or an empty training set."""
