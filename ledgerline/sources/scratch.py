"""Folders for intermediate tables of a job, shared by all machines and gone after it."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from ledgerline.session import work_root
from ledgerline.sources.files import delete


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder below the session's shared work folder, deleted when the block ends.

    What the block returns must not read from it any more; ``checkpoint()`` sees to that.
    """
    folder = f"{work_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    try:
        yield folder
    finally:
        delete(spark, folder)
