"""Exceptions that abort a job before it writes incorrect output."""


class MigrationError(Exception):
    """Base class for errors raised by this package."""


class SchemaError(MigrationError):
    """Raised when a column is missing or does not have its declared type."""


class RuleError(MigrationError):
    """Raised when a rule list references an unknown rule, argument or lookup table."""


class MappingConflictError(MigrationError):
    """In strict mode, a mapping gives one old value several new ones."""


class RunStopped(MigrationError):
    """Raised when a run is stopped intentionally. The run can be resumed."""
