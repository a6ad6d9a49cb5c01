"""Storing steps of an operator, as later steps read them more than once."""

from quarry.session import settle

__all__ = ["settle"]
