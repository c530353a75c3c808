"""Column expressions shared by every model: keys, times, calendar parts, measures."""

from starloom.functions.keys import date_key, surrogate_key
from starloom.functions.dates import (
    calendar_labels,
    calendar_parts,
    date_spine,
    decode_epoch_micros,
    epoch_micros_to_timestamp,
    month_label,
    month_number,
    timestamp_to_epoch_micros,
    trade_time,
)
from starloom.functions.measures import gross_amount, signed_quantity

__all__ = [
    "calendar_labels",
    "calendar_parts",
    "date_key",
    "date_spine",
    "decode_epoch_micros",
    "epoch_micros_to_timestamp",
    "gross_amount",
    "month_label",
    "month_number",
    "signed_quantity",
    "surrogate_key",
    "timestamp_to_epoch_micros",
    "trade_time",
]
