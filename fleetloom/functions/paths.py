"""Column expressions for file paths."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, replace, url_decode

# File extensions that Spark decompresses automatically on read.
_COMPRESSION_SUFFIX_PATTERN = r"(?i:bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"

# Percent-encodings needed for Spark to read a file as is. They cover the escape character itself, colons, hidden-file
# prefixes, slashes that would create an empty path segment, and the dot before a compression extension.
_PATH_ESCAPES = {
    "%": "%25",
    ":": "%3A",
    r"(?<![^/])\.": "%2E",
    "(?<![^/])_": "%5F",
    r"(?<![^/])/|/\z": "%2F",
    rf"\.(?={_COMPRESSION_SUFFIX_PATTERN})": "%2E",
}


def is_compressed(path: Column) -> Column:
    """Return whether the path has an extension that Spark decompresses on read."""
    return path.rlike(rf"\.{_COMPRESSION_SUFFIX_PATTERN}")


def listable_path(path: Column) -> Column:
    """Escape a path so it names a non-hidden, uncompressed file inside its base directory.

    The result is a relative path. :func:`percent_decode` reverses the escaping.
    """
    for pattern, replacement in _PATH_ESCAPES.items():
        path = regexp_replace(path, pattern, replacement)
    return path


def percent_decode(path: Column) -> Column:
    """Decode a percent-encoded path, preserving plus signs that ``url_decode`` alone would turn into spaces."""
    return url_decode(replace(path, lit("+"), lit("%2B")))
