"""Crash simulation for testing streaming job recovery."""

from __future__ import annotations

from pathlib import Path


def replay_with_crashes(replay, start_job, out: Path):
    """Replay the input, simulating a crash between write and checkpoint commit after each slice."""
    while replay.release():
        with start_job() as job:
            job.catch_up()
        for commit_log in out.rglob("_checkpoint/commits"):
            last_batch_id = max(int(entry.name) for entry in commit_log.glob("[0-9]*"))
            for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
                (commit_log / name).unlink(missing_ok=True)
    with start_job() as job:
        job.catch_up()
    return job.read()
