"""Declared schemas, readers and writers for the recommender's tables."""

from shelfwise.sources.schemas import (
    APP_REQUESTS,
    DICTIONARY,
    FACTORS,
    PRODUCT_META,
    PRODUCTS,
    REVIEWS,
    USERS,
)
from shelfwise.sources.tables import Tables, read_table, write_table

__all__ = [
    "APP_REQUESTS",
    "DICTIONARY",
    "FACTORS",
    "PRODUCT_META",
    "PRODUCTS",
    "REVIEWS",
    "USERS",
    "Tables",
    "read_table",
    "write_table",
]
