"""Application-level exceptions, as distinct from Spark execution errors."""


class InputRefused(ValueError):
    """The input failed validation in strict mode."""


class InvalidRows(InputRefused):
    """Some ledger or feed rows fail validation."""


class BrokenBooks(InputRefused):
    """A transaction, or the ledger as a whole, does not balance."""


class UndetectedFaultsError(RuntimeError):
    """A drill failed to detect one or more injected faults."""
