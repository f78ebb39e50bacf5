"""Helpers for testing streaming jobs."""

from pathlib import Path

from pyspark.sql import DataFrame

from dockcast.streaming.runner import Run
from tests.comparison import collect_sorted_rows


class RecordingSink:
    """A sink that records the rows of each micro-batch in memory."""

    def __init__(self) -> None:
        self.batches: dict[str, list[tuple]] = {}

    def __call__(self, df: DataFrame, batch: str) -> None:
        self.batches[batch] = collect_sorted_rows(df)

    def take(self) -> list[tuple]:
        """Return and clear all rows received since the last call."""
        rows = [row for batch in self.batches.values() for row in batch]
        self.batches.clear()
        return rows


def delete_last_checkpoint_commit(run: Run) -> None:
    """Simulate a crash between writing the last batch and committing it to the checkpoint."""
    commits_dir = Path(run.progress, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def list_data_files(directory: str) -> set[str]:
    """List a directory's data files recursively, excluding marker and checksum files."""
    paths = (path for path in Path(directory).rglob("part-*") if path.is_file())
    return {str(path.relative_to(directory)) for path in paths}
