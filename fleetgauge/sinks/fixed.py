"""Publish datasets at fixed paths for consumers that do not use this library.

``<root>/<name>`` contains only the current files. Each run first writes all datasets to a hidden staging folder, so a
failed read or write changes nothing. Each dataset is then swapped in with two renames. Previous versions are archived
under ``<root>/_previous``; output from earlier runs is never deleted. If a run is interrupted between renames, each
path is either complete or missing, and the next run repairs all of them.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.errors import StoreError
from fleetgauge.filesystem import Location
from fleetgauge.sinks.store import Table, write_files
from fleetgauge.workspace import run_concurrently


def publish_at_fixed_paths(
    spark: SparkSession, root: str, datasets: Mapping[Table, DataFrame]
) -> None:
    """Replace the data at ``<root>/<name>`` for each dataset."""
    root_folder = Location(spark, root)
    staging_folder = root_folder.new_folder("_draft")
    try:
        write_tasks = (
            partial(write_files, df.write, table, staging_folder / table.name)
            for table, df in datasets.items()
        )
        run_concurrently(spark, *write_tasks)
        archive_folder = (root_folder / "_previous").new_folder("run")
        for table in datasets:
            target = root_folder / table.name
            is_target_free = not target.exists() or target.rename_to(
                archive_folder / table.name
            )
            if not (is_target_free and (staging_folder / table.name).rename_to(target)):
                raise StoreError(f"{target} could not be replaced")
    finally:
        staging_folder.remove()
