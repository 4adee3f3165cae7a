"""Warehouse tables, the run log, the load runner and the framework around them."""

from billflow.loads.framework import Framework
from billflow.loads.warehouse import TableName, Warehouse

__all__ = ["Framework", "TableName", "Warehouse"
           ]
