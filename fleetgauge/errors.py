"""Exceptions raised by this library. Spark exceptions propagate unchanged."""


class SourceError(RuntimeError):
    """A source is misconfigured, missing, or does not have the declared columns."""


class StoreError(RuntimeError):
    """A store cannot be read or modified as requested."""


class LoadError(RuntimeError):
    """A table reload did not complete. The table's existing rows are unchanged."""
