"""Pure-Python reference implementations that compute each query's expected result independently of the library."""

__all__ = []
