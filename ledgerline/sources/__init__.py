"""Reading and writing warehouse tables."""

from ledgerline.sources.warehouse import Warehouse

__all__ = ["Warehouse"]
