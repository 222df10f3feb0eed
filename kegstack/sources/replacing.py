"""Staged table overwrites that preserve existing data on failure.

Spark's overwrite mode deletes a table before writing the new one. This module stages new tables
next to the existing ones and swaps them in by renaming once all writes complete. The old tables
are archived in a sibling ``_replaced`` folder, leaving deletion to a storage retention policy.
"""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from kegstack.sources import files

REPLACED_FOLDER = "_replaced"


@contextmanager
def replacing(spark: SparkSession, paths: Sequence[str]) -> Iterator[list[str]]:
    """Yield staging paths that replace all of ``paths`` if the block succeeds.

    If none of the paths exists yet, there is no data to protect and they are written directly.
    """
    if not any(files.exists(spark, path) for path in paths):
        yield list(paths)
        return

    path_parts = [files.split(spark, path) for path in paths]
    timestamp = datetime.now(UTC)
    with ExitStack() as cleanup_stack, ExitStack() as rollback_stack:

        def move_with_rollback(source: str, target: str) -> None:
            files.move(spark, source, target)
            rollback_stack.callback(files.move, spark, target, source)

        staging_paths = [
            files.join(
                cleanup_stack.enter_context(
                    files.temporary_folder(spark, folder, "_draft")
                ),
                name,
            )
            for folder, name in path_parts
        ]
        yield staging_paths
        for path, staging_path, (folder, name) in zip(paths, staging_paths, path_parts):
            if files.exists(spark, path):
                move_with_rollback(
                    path,
                    files.join(
                        folder, REPLACED_FOLDER, f"{name}-{timestamp:%Y%m%dT%H%M%S.%f}"
                    ),
                )
            move_with_rollback(staging_path, path)
        rollback_stack.pop_all()
