"""Column-level expressions shared by the operators."""

from marketlens.functions.keys import pad_zip
from marketlens.functions.numeric import clip, round_half_even
from marketlens.functions.timestamps import days_between, month_start, parse_timestamp

__all__ = [
    "clip",
    "days_between",
    "month_start",
    "pad_zip",
    "parse_timestamp",
    "round_half_even",
]
