"""Pure-Python reference implementations that compute each job's expected output row by row.

This package imports neither the library nor Spark and is not optimized for performance.
"""

from tests.brute_force.reports import ReportsReference as Expected

__all__ = ["Expected"]
