"""Land, curate and maintain a retailer's customer and transaction feeds with Spark."""

from tillhouse.session import build_session
from tillhouse.tables.namespace import Warehouse

__all__ = ["Warehouse", "build_session"]
