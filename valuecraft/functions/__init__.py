"""Column helpers built from Spark's own functions."""

from valuecraft.functions.columns import (
    created_kind,
    elapsed_days,
    hash_fraction_bucket,
    line_amount,
    micros_to_ntz,
    ntz_literal,
    ntz_micros,
    overall_score,
    parse_created,
    parse_integer_field,
    segment_code,
    strip_space,
    utc_micros,
    value_segment,
    year_month,
)

__all__ = [
    "created_kind",
    "elapsed_days",
    "hash_fraction_bucket",
    "line_amount",
    "micros_to_ntz",
    "ntz_literal",
    "ntz_micros",
    "overall_score",
    "parse_created",
    "parse_integer_field",
    "segment_code",
    "strip_space",
    "utc_micros",
    "value_segment",
    "year_month",
]
