"""Column expressions shared by the operators."""

from lumenstat.functions import dates, text

__all__ = ["dates", "text"]
