"""Billing and account analytics on Apache Spark."""

from ledgerloom.plans.books import Books
from ledgerloom.session import build_session
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.storage.warehouse import Warehouse

__all__ = ["DEFAULTS", "Books", "Settings", "Warehouse", "build_session"]
