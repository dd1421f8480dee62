"""Column expressions: JVM-side building blocks shared by the operators."""

from quarry.functions.number_text import decimal_text_to_double, epoch_millis_from_seconds_text, truthy_flag
from quarry.functions.payload import decode_payload, encode_reading, payload_error
from quarry.functions.timecols import floor_time, parse_created_utc, utc_day, utc_hour, window_label

__all__ = [
    "decimal_text_to_double",
    "decode_payload",
    "encode_reading",
    "epoch_millis_from_seconds_text",
    "floor_time",
    "parse_created_utc",
    "payload_error",
    "truthy_flag",
    "utc_day",
    "utc_hour",
    "window_label",
]
