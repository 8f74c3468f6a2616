"""Revenue of a sale line."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def revenue(quantity="quantity", price="price") -> Column:
    """Quantity times unit price as an unrounded double; null when either is null.

    No tax, discount or rounding: ``3 * 0.1`` stays ``0.30000000000000004``.  Zero and
    negative quantities are not rejected here; the contract check reports them.
    """
    return _col(quantity).cast("double") * _col(price)


def revenue_decimal(quantity="quantity", price="price") -> Column:
    """Revenue as exact money, ``decimal(18,2)``.

    The unit price is rounded half up to ``decimal(12,2)``, multiplied by the quantity
    exactly and held at two decimals, so ``3 * 0.10`` is ``0.30``.
    """
    unit = F.round(_col(price), 2).cast("decimal(12,2)")
    return (unit * _col(quantity).cast("decimal(20,0)")).cast("decimal(18,2)")
