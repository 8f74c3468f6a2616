"""Predicates on the order status.

The daily job removes cancelled orders.  Feeds spell the status ``Cancelled``, while the
legacy loader compared with ``cancelled`` and so removed nothing; by default the comparison
here ignores case, and ``case_sensitive=True`` keeps the legacy loader's exact comparison.
Nothing is trimmed or normalised, and a null status is never kept.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

CANCELLED = "cancelled"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def kept_status(status="status", excluded: str = CANCELLED, case_sensitive: bool = False) -> Column:
    """True for a status that is not null and differs from ``excluded``."""
    s = _col(status)
    if case_sensitive:
        return s.isNotNull() & (s != F.lit(excluded))
    return s.isNotNull() & (F.lower(s) != F.lit(excluded.lower()))


def cancelled(status="status", case_sensitive: bool = False) -> Column:
    """True when the status is exactly cancelled (ignoring case unless asked); false for null."""
    s = _col(status)
    hit = (s == F.lit(CANCELLED)) if case_sensitive else (F.lower(s) == F.lit(CANCELLED))
    return F.coalesce(hit, F.lit(False))
