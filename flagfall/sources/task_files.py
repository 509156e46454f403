"""File access from Python workers, where the JVM's Hadoop file systems are unavailable."""

from __future__ import annotations

import re

from pyarrow import fs

# Map Hadoop URI schemes to their Arrow equivalents where the names differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_URI_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<host>[^/]*))?(?P<path>/.*)", re.DOTALL
)


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style location (not percent-encoded) to an Arrow file system and a path within it."""
    uri_match = _URI_PATTERN.fullmatch(location)
    if uri_match is None:
        return fs.LocalFileSystem(), location
    if uri_match["scheme"] == "file":
        return fs.LocalFileSystem(), uri_match["path"]
    scheme = _ARROW_SCHEMES.get(uri_match["scheme"], uri_match["scheme"])
    filesystem, root_path = fs.FileSystem.from_uri(
        f"{scheme}://{uri_match['host'] or ''}/"
    )
    return filesystem, root_path.rstrip("/") + uri_match["path"]
