"""The feed contract: what a valid sale record looks like.

Each rule is named after the column it checks.  ``violations`` lists the names of the rules a
row breaks, in column order, as an ``array<string>`` that is empty for a valid row.
Comparisons are exact: case, white space and Unicode form all matter.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.validity import valid_day, valid_time


@dataclass(frozen=True)
class FeedContract:
    """Allowed ranges and vocabularies of the sale fields (bounds are inclusive)."""

    seller_id: tuple = (1, 5000)
    product_id: tuple = (1, 20000)
    # Product categories of the shop feeds; "Décor" is written with the composed é.
    categories: tuple = ("Garden", "Kitchen", "Books", "Sports", "Beauty", "Office", "Pets", "Décor")
    quantity: tuple = (1, 10)
    price: tuple = (0.01, 10000.0)
    # Order statuses a feed may send.
    statuses: tuple = ("Pending", "Shipped", "Delivered", "Cancelled")


DEFAULT_CONTRACT = FeedContract()


def _outside(c: Column, bounds: tuple) -> Column:
    return c.isNull() | ~c.between(bounds[0], bounds[1])


def _not_in(c: Column, values: tuple) -> Column:
    return c.isNull() | ~c.isin(*values)


def broken_rules(contract: FeedContract = DEFAULT_CONTRACT, cols: dict | None = None) -> list:
    """(rule name, predicate true when broken) for the eight fields, in column order.

    ``cols`` maps a field name to the column holding it; by default the field's own name.
    """
    cols = cols or {}

    def c(name: str) -> Column:
        return cols.get(name, F.col(name))

    return [
        ("seller_id", _outside(c("seller_id"), contract.seller_id)),
        ("product_id", _outside(c("product_id"), contract.product_id)),
        ("category", _not_in(c("category"), contract.categories)),
        ("quantity", _outside(c("quantity"), contract.quantity)),
        ("price", _outside(c("price"), contract.price)),
        ("status", _not_in(c("status"), contract.statuses)),
        ("date", valid_day(c("date")).isNull()),
        ("time", F.coalesce(~valid_time(c("time")), F.lit(True))),
    ]


def violations(contract: FeedContract = DEFAULT_CONTRACT, cols: dict | None = None, extra: dict | None = None) -> Column:
    """Names of the broken rules in column order; empty when the row is valid.

    ``extra`` maps a rule name to an additional predicate (for example a wrong JSON type)
    that also breaks that rule.
    """
    extra = extra or {}
    tags = []
    for name, broken in broken_rules(contract, cols):
        if name in extra:
            broken = extra[name] | broken
        tags.append(F.when(broken, F.lit(name)))
    return F.array_compact(F.array(*tags))
