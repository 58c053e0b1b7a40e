"""Capacity planning: headroom, load distribution and host rebalancing."""
