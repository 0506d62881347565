"""Column expressions shared by every operator. All are built-in Spark expressions (codegen, no UDFs)."""

from marketlens.functions.parsing import (
    availability_flag,
    flag,
    iso_date,
    money,
    month_number,
    weekday_number,
)
from marketlens.functions.text import amenity_count, code_point_length, letter_tokens
from marketlens.functions.geo import center_distance_km, euclidean

__all__ = [
    "amenity_count",
    "availability_flag",
    "center_distance_km",
    "code_point_length",
    "euclidean",
    "flag",
    "iso_date",
    "letter_tokens",
    "money",
    "month_number",
    "weekday_number",
]
