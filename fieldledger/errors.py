"""Exceptions raised by the library."""


class LedgerError(Exception):
    """Base class for non-retryable errors in data, settings or stored output."""


class SettingsError(LedgerError):
    """A required setting is missing or invalid."""


class UnknownNameError(LedgerError):
    """No relation, report or file format has the given name."""


class SchemaMismatchError(LedgerError):
    """A relation is missing a column or has a column of the wrong type."""


class MalformedValueError(LedgerError):
    """Strict mode encountered a value that lenient mode would parse as null."""


class IncompleteOutputError(LedgerError):
    """The output was never written, or the run that writes it has not finished."""


class UnmanagedFolderError(LedgerError):
    """An output would overwrite a folder that this library did not write."""


class RowCountMismatchError(LedgerError):
    """The row count of the written files differs from that of the query result."""


class CorruptOutputError(LedgerError):
    """Files were removed, added or modified after the export completed."""


class TransferError(LedgerError):
    """Some files of a bundle failed to transfer; a later delivery resumes where this one stopped."""


class LinkCreationError(LedgerError):
    """A bundle was uploaded, but the store did not return a link to it."""
