"""Convergence checks that raise an error rather than silently accept an unconverged model."""

from __future__ import annotations

MAX_ITERATIONS = 1000


class NotConvergedError(Exception):
    """Raised when training reaches the iteration limit without converging."""


def require_convergence(algorithm: str, iterations: int, max_iterations: int) -> None:
    if iterations >= max_iterations:
        raise NotConvergedError(
            f"{algorithm} has not converged after {iterations} iterations"
        )
