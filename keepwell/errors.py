"""Exceptions that callers can handle."""


class KeepwellError(Exception):
    """Base class for errors raised by this library."""


class SettingsError(KeepwellError):
    """A settings file is invalid."""


class MissingInputError(KeepwellError):
    """A required table, file or column does not exist."""


class UnreadableInputError(KeepwellError):
    """No value in an input column can be parsed as the column's type."""


class NoModelError(MissingInputError):
    """No complete model has been saved."""


class RowCountError(KeepwellError):
    """A feature table does not have exactly one row per label."""


class ModelTooLargeError(KeepwellError):
    """The requested models exceed the node limit for distribution to executors."""


class ConcurrentWriteError(KeepwellError):
    """A concurrent writer committed first. The table is intact and contains that writer's data."""
