"""Tellerline: Spark jobs for a retail bank's message stream, ledger and fraud detection."""

from tellerline.session import build_session
from tellerline.settings import FraudSettings
from tellerline.sources.tables import Bank

__all__ = ["Bank", "FraudSettings", "build_session"]
