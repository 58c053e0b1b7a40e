"""The compute report: each cluster's size, hardware, spare hosts, location and tags."""
