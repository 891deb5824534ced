"""Exception types that callers may want to handle separately."""


class SchemaMismatchError(ValueError):
    """Raised when a batch's schema is incompatible with the target table."""


class InvalidInputError(ValueError):
    """Raised in strict mode for a file or row that would otherwise be quarantined."""


class TableOwnershipError(PermissionError):
    """Raised on an attempt to delete rows from a table that this library did not create."""
