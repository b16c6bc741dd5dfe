"""Convergence checks for iterative solvers."""

import warnings

MAX_ITERATIONS = 300


class ConvergenceWarning(RuntimeWarning):
    """A fit reached its iteration limit. Use an "error" warnings filter to fail the job instead."""


def check_converged(algorithm: str, iterations: int, max_iterations: int) -> None:
    if iterations >= max_iterations:
        message = f"{algorithm} did not converge within {max_iterations} iterations; raise max_iterations"
        warnings.warn(message, ConvergenceWarning, stacklevel=2)
