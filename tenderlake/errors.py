"""Exceptions for data and configuration errors, as opposed to Spark failures."""


class TenderlakeError(Exception):
    """Base class for all errors explicitly raised by this library."""


class UsageError(TenderlakeError):
    """A setting, query name or parameter is invalid."""


class MissingInputError(TenderlakeError):
    """A required file, table, column or setting is missing."""


class MalformedFileError(TenderlakeError):
    """A source CSV file cannot be parsed as a table."""


class SchemaMismatchError(TenderlakeError):
    """The input columns do not match the target table's schema."""


class ReconciliationError(TenderlakeError):
    """Totals do not reconcile to the cent."""


class RefreshFailedError(TenderlakeError):
    """A refresh ended before every warehouse table was reloaded."""
