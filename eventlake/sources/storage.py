"""Files that tasks open themselves, on the storage that Spark uses.

Spark names storage by the schemes of its own connectors; Arrow's file systems
know the same places under fewer names.
"""

from __future__ import annotations

import re
from urllib.request import urlopen

from pyarrow import fs

#: Schemes of Spark's connectors, and what Arrow calls the same storage.
SAME_STORAGE = {"s3a": "s3", "s3n": "s3", "abfss": "abfs", "wasb": "abfs", "wasbs": "abfs"}
TIMEOUT_SECONDS = 60


def arrow_uri(place: str) -> str:
    """A path or URI as Arrow's file systems take it."""
    scheme, colon, rest = place.partition(":")
    if not colon or "/" in scheme:
        return place
    if scheme == "file":
        return "/" + rest.lstrip("/")
    if scheme == "dbfs":  # mounted on every machine
        return "/dbfs/" + rest.lstrip("/")
    rest = re.sub(r"\.blob\.core\.", ".dfs.core.", rest) if scheme.startswith("wasb") else rest
    return f"{SAME_STORAGE.get(scheme, scheme)}:{rest}"


def file_system(place: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``place``, and the path within it."""
    return fs.FileSystem.from_uri(arrow_uri(place))


def read_file(place: str) -> bytes:
    """A whole file, from storage or from the web; an ``OSError`` if it cannot be read."""
    if place.startswith(("http://", "https://")):
        with urlopen(place, timeout=TIMEOUT_SECONDS) as answer:
            return answer.read()
    store, path = file_system(place)
    with store.open_input_stream(path, compression=None) as file:
        return file.read()
