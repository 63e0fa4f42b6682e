"""Column expressions shared by the churn jobs."""

from churnlens.functions.columns import (
    RISK_SEGMENTS,
    STATUS_LABELS,
    is_bad_date,
    iso_date,
    key_hash,
    nan_to_null,
    plus_one_ratio,
    risk_segment,
    salted_hash,
    segment_frame,
    status_label,
)

__all__ = [
    "RISK_SEGMENTS", "STATUS_LABELS", "is_bad_date", "iso_date", "key_hash", "nan_to_null",
    "plus_one_ratio", "risk_segment", "salted_hash", "segment_frame", "status_label",
]
