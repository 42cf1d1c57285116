"""Exceptions that abort a run to avoid publishing incorrect data."""


class ScoreloomError(Exception):
    """Base class for all Scoreloom exceptions."""


class InputError(ScoreloomError):
    """A required input is missing or invalid."""


class TaxonomyConflictError(InputError):
    """The registry assigns a source to two composites, or a benchmark to two families."""


class SnapshotError(ScoreloomError):
    """A snapshot or stage checkpoint is missing, or the request for it is invalid."""
