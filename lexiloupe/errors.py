"""Exceptions that callers can handle."""


class LexiloupeError(Exception):
    """Base class for all errors explicitly raised by this library."""


class InvalidSettings(LexiloupeError, ValueError):
    """An option is out of range or refers to something that does not exist."""


class MissingColumns(LexiloupeError, ValueError):
    """An input is missing a required column."""


class EmptyVocabulary(LexiloupeError):
    """No terms remain after applying the document frequency bounds."""


class MissingLabel(LexiloupeError):
    """The training data has fewer than two distinct labels."""


class NotConverged(LexiloupeError):
    """A fit reached its iteration limit without converging. No partial result is returned."""


class NotPublished(LexiloupeError, LookupError):
    """No committed output with the requested name exists at the location."""


class SweepFailed(LexiloupeError):
    """At least one feature set in a sweep could not be published."""
