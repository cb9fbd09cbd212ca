"""The source protocol and the batches that sources provide to jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Any, Protocol

from pyspark.sql import DataFrame

Position = Mapping[str, Any]


@dataclass(frozen=True)
class Batch:
    """The input for one job run.

    :param position: the checkpoint to save once the rows are written.
    :param rejected: invalid lines excluded from ``rows``, if the source validates its input.
    """

    rows: DataFrame
    position: Position
    rejected: DataFrame | None = None


class Source(Protocol):
    """A data source that can be read incrementally from a checkpoint."""

    def batches(self, position: Position) -> Iterator[Batch]:
        """Yield batches after ``position``, oldest first. An empty position reads from the start."""
