"""The three sales channels under one descriptor.

Store, catalog and web sales (and their returns) carry the same facts under
different column prefixes and a few different role names. A :class:`Channel`
maps a role (``item_sk``, ``customer_sk``, ``order_number`` ...) to the
channel's column, so an analysis can be written once for all channels.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True, eq=False)
class Channel:
    name: str
    sales_table: str
    returns_table: str
    sales_prefix: str
    returns_prefix: str
    sales_roles: dict = field(default_factory=dict)
    returns_roles: dict = field(default_factory=dict)

    def s(self, role: str) -> str:
        """Column name of a sales role, e.g. ``s("item_sk")`` -> ``ss_item_sk``."""
        return self.sales_prefix + self.sales_roles.get(role, role)

    def r(self, role: str) -> str:
        """Column name of a returns role, e.g. ``r("return_amt")`` -> ``cr_return_amount``."""
        return self.returns_prefix + self.returns_roles.get(role, role)

    def sc(self, role: str) -> Column:
        return F.col(self.s(role))

    def rc(self, role: str) -> Column:
        return F.col(self.r(role))


STORE = Channel(
    name="store",
    sales_table="store_sales",
    returns_table="store_returns",
    sales_prefix="ss_",
    returns_prefix="sr_",
    sales_roles={"order_number": "ticket_number", "bill_customer_sk": "customer_sk", "bill_addr_sk": "addr_sk"},
    returns_roles={
        "order_number": "ticket_number",
        "returning_customer_sk": "customer_sk",
        "returned_time_sk": "return_time_sk",
    },
)

CATALOG = Channel(
    name="catalog",
    sales_table="catalog_sales",
    returns_table="catalog_returns",
    sales_prefix="cs_",
    returns_prefix="cr_",
    sales_roles={"customer_sk": "bill_customer_sk", "addr_sk": "bill_addr_sk"},
    returns_roles={"return_amt": "return_amount", "customer_sk": "returning_customer_sk"},
)

WEB = Channel(
    name="web",
    sales_table="web_sales",
    returns_table="web_returns",
    sales_prefix="ws_",
    returns_prefix="wr_",
    sales_roles={"customer_sk": "bill_customer_sk", "addr_sk": "bill_addr_sk"},
    returns_roles={"customer_sk": "returning_customer_sk", "store_credit": "account_credit"},
)

CHANNELS = (STORE, CATALOG, WEB)
