"""JSON checkpoint file that stores a job's source position."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from lakeweir import storage
from lakeweir.errors import CheckpointError
from lakeweir.sources.batch import Position


class Checkpoint:
    """A job's checkpoint file. Its path is also the job's writer ID in the target table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = storage.qualify_path(spark, path)

    @property
    def ledger_folder(self) -> str:
        """Directory where a file job tracks its processed files."""
        return f"{self.path}.ledger"

    @property
    def stream_folder(self) -> str:
        """Spark checkpoint location, used instead of the file when the job runs as a stream."""
        return f"{self.path}.stream"

    def load(self) -> Position:
        """Return the stored position, or an empty one before the first run.

        Only a missing file indicates a first run. Treating a corrupt or inaccessible file the same
        way would reprocess all input.
        """
        try:
            position = json.loads(storage.read_text(self.spark, self.path))
        except FileNotFoundError:
            if storage.exists(self.spark, self.stream_folder):
                raise CheckpointError(f"{self.path} belongs to a stream") from None
            return {}
        except ValueError as error:
            raise CheckpointError(f"{self.path} is not valid JSON: {error}") from error
        if not isinstance(position, dict):
            raise CheckpointError(f"{self.path} does not hold a JSON object")
        return position

    def save(self, position: Position) -> None:
        """Replace the stored position atomically."""
        storage.write_text(self.spark, self.path, json.dumps(position))
