"""Numeric column helpers shared by every report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_even(c, places: int = 0) -> Column:
    """Round half to even after scaling by 10**places, as NumPy's ``round`` does.

    Spark's ``round`` rounds half up and ``bround`` works on the decimal
    expansion of the double; scaling and ``rint`` reproduces the binary
    behaviour that money times a four-place probability needs.
    """
    scale = float(10 ** places)
    if places == 0:
        return F.rint(_col(c))
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def exact_sum(c, places: int = 2) -> Column:
    """Sum of values with a fixed number of decimals, exact and independent of row order.

    Doubles are summed as decimals and cast back, so the total does not depend
    on how rows fall into partitions. A sum over no rows is null.
    """
    return F.sum(_col(c).cast(f"decimal(38,{places})")).cast("double")


def churned(churn_type="churn_type") -> Column:
    """1 when the actual label is anything but 'Stayed'; a missing label counts as churned."""
    return F.when(_col(churn_type).eqNullSafe(F.lit("Stayed")), F.lit(0)).otherwise(F.lit(1))


def has_left(churn_type="churn_type") -> Column:
    """Whether the actual label says that the subscriber left the company; a missing label does not."""
    return F.coalesce(_col(churn_type) == "Company_Churn", F.lit(False))
