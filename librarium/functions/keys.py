"""Line payloads and key namespaces of the catalog dumps.

Dump lines look like ``/type/edition \\t /books/OL1M \\t 3 \\t <time> \\t {json}``.
Keys inside carry namespaces (``/books/``, ``/works/``, ``/authors/``) that the
lake drops.  The stripping runs over the whole text, so it also removes any
``/word/`` inside titles or URLs: ``Either/Or/Both`` becomes ``EitherBoth``.
That is the catalog's established key convention and downstream joins rely on
it, so it is kept as is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Deleted left to right: "/{", "/}", and "/" + any run of Unicode letters,
# digits or underscores + "/".  Spark's \w is ASCII-only, hence explicit classes.
KEY_NAMESPACE_PATTERN = r"/(?:[{}]|[\p{L}\p{N}_]*/)"


def json_payload(line: Column) -> Column:
    """The line from its first '{' to the end; null when the line has no '{'."""
    pos = F.instr(line, "{")
    return F.when(pos > 0, F.substr(line, pos))


def strip_key_namespaces(text: Column) -> Column:
    """Delete every key namespace (and '/{', '/}') from a text, left to right."""
    return F.regexp_replace(text, F.lit(KEY_NAMESPACE_PATTERN), F.lit(""))


def stripped_payload(line: Column) -> Column:
    """The JSON payload of a dump line with key namespaces removed, ready to parse."""
    return strip_key_namespaces(json_payload(line))
