"""Column expressions shared by the operators: text, time, JSON payloads and messages."""

from tidemark.functions.text import id_key, is_blank
from tidemark.functions.times import iso_z_text, parse_iso_utc, utc_date, utc_day_start
from tidemark.functions.payload import (
    payload_keys,
    payload_is_object,
    payload_has_key,
    payload_value,
    value_decimal,
    value_is_number,
    value_json_type,
)
from tidemark.functions.messages import first_k_joined, ranked

__all__ = [
    "id_key", "is_blank", "iso_z_text", "parse_iso_utc", "utc_date", "utc_day_start", "payload_keys", "payload_is_object",
    "payload_has_key", "payload_value", "value_decimal", "value_is_number", "value_json_type",
    "first_k_joined", "ranked",
]
