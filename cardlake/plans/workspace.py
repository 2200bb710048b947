"""Where jobs keep the tables they write for themselves: below the checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from cardlake.checkpoints import checkpoint_folder

__all__ = ["checkpoint_folder", "new_folder"]


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint folder for one run's tables."""
    return f"{checkpoint_folder(spark).rstrip('/')}/cardlake/{purpose}-{uuid.uuid4().hex}"
