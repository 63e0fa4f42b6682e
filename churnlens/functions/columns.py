"""Column expressions shared by the churn jobs.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Risk segments: intervals open on the left and closed on the right, as
# (label, lower bound exclusive, upper bound inclusive), lowest first.
RISK_SEGMENTS = (
    ("Low Risk", 0.0, 0.3),
    ("Medium Risk", 0.3, 0.6),
    ("High Risk", 0.6, 1.0),
)

# Account status names for the 0/1 churn label.
STATUS_LABELS = {0: "Active", 1: "Churned"}

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c: ColumnOrName) -> Column:
    """Parse strict ``yyyy-mm-dd`` text into a date; anything else becomes null.

    Four, two and two ASCII digits, a real calendar day and no surrounding
    spaces: ``'2023-02-30'``, ``'31/12/2023'``, ``'N/A'`` and blanks give null
    instead of failing the job. A column that is already a date passes through
    the same check unchanged.
    """
    text = _col(c).cast("string")
    return F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd")).cast("date")


def is_bad_date(c: ColumnOrName) -> Column:
    """True when the text is present but is not a valid ``yyyy-mm-dd`` day."""
    return _col(c).isNotNull() & iso_date(c).isNull()


def nan_to_null(c: ColumnOrName) -> Column:
    """Turn a floating-point NaN into null, so means and sums skip it."""
    return F.nanvl(_col(c).cast("double"), F.lit(None).cast("double"))


def key_hash(text: ColumnOrName) -> Column:
    """Unsigned 32-bit hash: the first 8 hex digits of the MD5 of the UTF-8 text.

    Depends only on the text, so any split built on it is repeatable and does
    not change with row order or partitioning.
    """
    return F.conv(F.substring(F.md5(_col(text)), 1, 8), 16, 10).cast("bigint")


def salted_hash(salt: str, seed: int, key: ColumnOrName) -> Column:
    """:func:`key_hash` of ``'<salt>:<seed>:<key>'``."""
    return key_hash(F.concat(F.lit(f"{salt}:{seed}:"), _col(key)))


def plus_one_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """``numerator / (denominator + 1)`` as a double; 0 when that divisor is 0.

    The ``+ 1`` applies to every row, not only to zero denominators.
    """
    num = _col(numerator).cast("double")
    den = _col(denominator).cast("double") + F.lit(1.0)
    return F.coalesce(F.try_divide(num, den), F.lit(0.0))


def status_label(churned: ColumnOrName = "churned") -> Column:
    """0 gives ``'Active'``, 1 gives ``'Churned'``, anything else null."""
    c = _col(churned)
    return F.when(c == 0, F.lit(STATUS_LABELS[0])).when(c == 1, F.lit(STATUS_LABELS[1]))


def risk_segment(score: ColumnOrName = "churn_risk_score") -> Column:
    """Segment label for a score: (0, 0.3] Low, (0.3, 0.6] Medium, (0.6, 1] High.

    Scores outside (0, 1], NaN and null get no segment. A chained ``when`` is
    used rather than a left-closed bucketizer, so 0.3 is Low and 0.6 Medium.
    """
    s = nan_to_null(score)
    expr = None
    for label, low, high in RISK_SEGMENTS:
        cond = (s > F.lit(low)) & (s <= F.lit(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def segment_frame(spark):
    """The three risk segments as a tiny dimension table, in severity order."""
    return spark.createDataFrame(
        [(label, i) for i, (label, _, _) in enumerate(RISK_SEGMENTS)],
        "risk_segment string, segment_order int")
