"""Helpers that simulate a producer delivering files to a streaming source directory."""

import datetime as dt
import itertools
import json
import os
import time

from pedalpulse.streaming.options import StreamOptions
from tests.support.awkward import write_table

SINGLE_FILE_OPTIONS = StreamOptions(once=True, show_rows=0)
SINGLE_BATCH_OPTIONS = StreamOptions(files_per_batch=None, once=True, show_rows=0)
POLLING_OPTIONS = StreamOptions(interval="0 seconds", show_rows=0)

# A synthetic station file; its last line is deliberately truncated.
STATION_FILE = (
    "Number,Label,Latitude,Longitude,Docks,Town,Opened",
    "1,Pier,0,0,10,Town,8/6/2013",
    "2,Mill,0,1,20,Town,8/6/2013",
    "3,Farm,5,5,30,Village,8/6/2013",
    "4,Torn",
)

_arrival_times = itertools.count(int(time.time()) - 10_000)


def action_time(minute, second=0):
    """Return a naive UTC timestamp offset from midnight on the first day of the action feed."""
    return dt.datetime(2016, 10, 7) + dt.timedelta(minutes=minute, seconds=second)


def make_action_line(event_time, action):
    """Return one line of the JSON action feed."""
    return json.dumps({"time": f"{event_time.isoformat()}Z", "action": action})


def trip_line(number, *, seconds=600, start="8/31/2014 8:00", route=(1, 2)):
    """Return one line of a trip CSV file."""
    return f"{number},{seconds},{start},A,{route[0]},8/31/2014 8:10,B,{route[1]},7,Customer,00501"


def _deliver_atomically(path, write_fn):
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f"_{path.name}")
    write_fn(temp_path)
    arrival_time = next(_arrival_times)
    os.utime(temp_path, (arrival_time, arrival_time))
    temp_path.rename(path)
    return str(path)


def deliver_lines(path, *lines, end="\n"):
    """Atomically write a text file with a later mtime than previous files and return its path."""
    text = "".join(line + end for line in lines)
    return _deliver_atomically(
        path, lambda temp_path: temp_path.write_bytes(text.encode())
    )


def deliver_rows(path, table_name, *rows):
    """Atomically write a Parquet file for ``table_name``; pass the rows without ``file_id``."""
    return _deliver_atomically(
        path,
        lambda temp_path: write_table(
            temp_path, table_name, [(*row, 1) for row in rows]
        ),
    )


def remove_last_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash just before that batch committed."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for file in (
        *commits_dir.glob(f"{last_batch_id}*"),
        *commits_dir.glob(f".{last_batch_id}.*"),
    ):
        file.unlink()


def get_batch_sizes(job):
    """Return the input row count of each non-empty micro-batch in a job's first query."""
    return [
        progress.numInputRows
        for progress in job.queries[0].recentProgress
        if progress.numInputRows
    ]
