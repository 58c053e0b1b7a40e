"""Report definitions, organised by domain.

In each package, ``queries`` connects the transformations to a fleet's sources and exposes them by report name,
and ``sql`` provides a plain SQL equivalent of each report. The other modules hold the DataFrame transformations.
"""
