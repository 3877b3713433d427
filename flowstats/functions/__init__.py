"""Column expressions shared by the jobs. All are built-in Spark expressions, so they
run inside whole-stage code generation with no Python on the executors."""

from flowstats.functions.text import (
    characters, decode_utf8, mask_tail, split_fields, split_keep_inner, strip_control,
)
from flowstats.functions.numbers import parse_decimal, parse_int, parse_long
from flowstats.functions.times import parse_log_time, utc_date, window_end_epoch

__all__ = [
    "characters", "decode_utf8", "mask_tail", "split_fields", "split_keep_inner", "strip_control",
    "parse_decimal", "parse_int", "parse_long", "parse_log_time", "utc_date", "window_end_epoch",
]
