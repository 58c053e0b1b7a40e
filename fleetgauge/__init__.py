"""Capacity and fault-zone analytics for virtual-machine fleets, on Spark."""

from fleetgauge.fleet import Fleet
from fleetgauge.policy import Policy
from fleetgauge.sinks.store import Store

__all__ = ["Fleet", "Policy", "Store"]
