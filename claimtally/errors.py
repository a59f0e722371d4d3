"""Exceptions that abort a job."""


class ClaimtallyError(Exception):
    """Base class for claimtally exceptions."""


class ConfigurationError(ClaimtallyError):
    """The job cannot run safely with the given session configuration or arguments."""


class MissingColumnsError(ClaimtallyError):
    """An input table is missing a required column."""


class BrokenArchiveError(ClaimtallyError):
    """A required archive is not a readable ZIP file."""


class RowCountError(ClaimtallyError):
    """The row count changed in a step that must preserve it."""


class UnfinishedReportError(ClaimtallyError):
    """Related reports do not all come from the same completed run."""
