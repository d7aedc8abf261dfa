"""Argument validation and iteration limit errors for operators and jobs."""

from __future__ import annotations


class ConvergenceError(RuntimeError):
    """Raised when an algorithm does not converge within its iteration limit."""


def require_positive(**values: float) -> None:
    """Raise a ValueError naming the first argument that is not greater than zero."""
    for name, value in values.items():
        if not value > 0:
            raise ValueError(f"{name} must be positive, not {value}")
