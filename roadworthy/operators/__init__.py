"""Reusable DataFrame transformations. They are independent of storage paths and pass unused columns through."""
