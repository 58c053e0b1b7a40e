"""The storage report: arrays, tiers and capacity per host and cluster."""
