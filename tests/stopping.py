"""Simulate a streaming query crash by modifying its checkpoint."""

from pathlib import Path


def delete_last_commit(output_dir):
    """Delete the latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in Path(output_dir).glob("checkpoint/**/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
