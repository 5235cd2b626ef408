"""Exception types raised by load operations."""


class LoadError(Exception):
    """Base class for all tableferry exceptions."""


class InvalidArgument(LoadError, ValueError):
    """An argument is missing or malformed. Nothing was changed."""


class SchemaMismatch(LoadError):
    """The data is incompatible with the table's schema. Nothing was changed."""


class TableExists(LoadError):
    """The target table already exists and the save mode does not allow modifying it."""


class MissingTable(LoadError):
    """A table required by the load does not exist."""


class StatementFailed(LoadError):
    """The database rejected a connection or statement. Any open transaction was rolled back."""


class VerificationFailed(LoadError):
    """The written data does not match the source, so the load was not completed."""


class PartialLoad(LoadError):
    """A load that cannot be taken back went wrong, and some of its rows may have stayed."""
