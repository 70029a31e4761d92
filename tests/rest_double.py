"""A file-backed stand-in for the feeds' REST API, for tests only.

The argument is ``<folder>|<inclusive or exclusive>``; ``<folder>`` holds one
JSON file per feed (slashes in the feed path become ``__``) with all of its
records. ``after-timestamp`` is applied with the chosen inclusiveness and
records come back in ascending time, at most ``limit`` of them.
"""

from __future__ import annotations

import datetime as dt
import json


class FileTransport:
    def __init__(self, arg: str):
        self.folder, _, mode = arg.partition("|")
        self.inclusive = mode == "inclusive"

    def get(self, path: str, params: dict[str, str]) -> tuple[int, str]:
        name = path.strip("/").replace("/", "__")
        try:
            with open(f"{self.folder}/{name}.json") as fh:
                records = json.load(fh)
        except FileNotFoundError:
            return 500, '{"error": "no such feed"}'
        if "after-timestamp" not in params:
            return 200, json.dumps(records)

        def at(r):
            return dt.datetime.fromisoformat(r["timestamp"].replace("Z", "+00:00"))

        after = dt.datetime.fromisoformat(params["after-timestamp"].replace("Z", "+00:00"))
        keep = [r for r in records if (at(r) >= after if self.inclusive else at(r) > after)]
        keep.sort(key=at)
        return 200, json.dumps(keep[: int(params["limit"])])
