"""Scalar Column functions (all native Spark expressions, no Python UDFs)."""

from shotlens.functions.columns import (
    abs_errors,
    array_mean,
    clean_product,
    expand_thousands,
    exceeds,
    extended_json_time,
    from_epoch_seconds,
    machine_code,
    machine_number,
    mae,
    nan_to_null,
    noise_to_label,
    not_header,
    parse_decimal,
    parse_time,
    record_key,
    slot_key,
    to_epoch_seconds,
)
from shotlens.functions.timeutil import cutoff, to_timestamp_literal

__all__ = [
    "abs_errors", "array_mean", "clean_product", "expand_thousands", "exceeds",
    "extended_json_time", "from_epoch_seconds", "machine_code", "machine_number", "mae",
    "nan_to_null", "noise_to_label", "not_header", "parse_decimal", "parse_time",
    "record_key", "slot_key", "to_epoch_seconds", "cutoff", "to_timestamp_literal",
]
