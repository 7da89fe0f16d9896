"""Reading source extracts and writing warehouse tables."""

from starmart.sources.tables import read_source
from starmart.sources.warehouse import Warehouse, workspace_root

__all__ = ["read_source", "Warehouse", "workspace_root"]
