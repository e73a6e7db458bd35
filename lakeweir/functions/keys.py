"""Parse and build object keys.

Keys are parsed from the right as ``<root>/<zone>/<source>/<name>``. Parsing is case-sensitive, counts empty
segments and does not trim whitespace. Functions read the ``object_key`` column unless given another.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    left,
    length,
    lit,
    regexp_replace,
    sha2,
    substring,
    substring_index,
    unix_micros,
    url_decode,
    when,
)

from lakeweir import zones
from lakeweir.functions import utc
from lakeweir.functions.columns import ColumnOrName, column

KEY = "object_key"
STAMP_LENGTH = len("yyyyMMdd_HHmmss_")


def name(key: ColumnOrName = KEY) -> Column:
    return substring_index(key, "/", -1)


def source_id(key: ColumnOrName = KEY) -> Column:
    return _segment_from_right(key, 2)


def zone(key: ColumnOrName = KEY) -> Column:
    return _segment_from_right(key, 3)


def root(key: ColumnOrName = KEY) -> Column:
    return left(key, length(key) - length(substring_index(key, "/", -3)) - 1)


def folder(key: ColumnOrName = KEY) -> Column:
    """Return the key up to and including its last ``/``, or an empty string if it has none."""
    return left(key, length(key) - length(name(key)))


def is_too_short(key: ColumnOrName = KEY) -> Column:
    """Check whether the key has fewer than four segments."""
    return substring_index(key, "/", -3) == column(key)


def is_file(key: ColumnOrName = KEY) -> Column:
    """Check whether the key is a file rather than an object store directory marker."""
    return ~column(key).endswith("/")


def is_json(key: ColumnOrName = KEY) -> Column:
    return column(key).endswith(zones.ACCEPTED_EXTENSION)


def is_placeholder(key: ColumnOrName = KEY) -> Column:
    """Check whether the key is a placeholder that preserves a directory. Jobs tag these but never move them."""
    return column(key).contains(zones.PLACEHOLDER_MARKER)


def is_in_landing_zone(key: ColumnOrName = KEY) -> Column:
    return coalesce(column(key).contains(zones.LANDING_MARKER), lit(False))


def is_file_in_zone(zone_name: str, key: ColumnOrName = KEY) -> Column:
    """Check whether the key is a file in the given zone of the arrival hub, at any depth."""
    return column(key).startswith(f"{zones.HUB}/{zone_name}/") & is_file(key)


def build_filename_prefix(
    timestamp: ColumnOrName,
    *,
    date: bool = True,
    time: bool = True,
    token: Column | None = None,
    separator: str = "_",
) -> Column:
    """Build a file name prefix from the UTC date, UTC time and token, each followed by the separator."""
    parts = [
        utc.format_compact_date(timestamp) if date else None,
        utc.format_compact_time(timestamp) if time else None,
        token,
    ]
    return concat(
        lit(""), *[concat(part, lit(separator)) for part in parts if part is not None]
    )


def stamp_time(file_name: ColumnOrName) -> Column:
    """Parse a file name's ``yyyyMMdd_HHmmss_`` prefix as a timestamp, returning null if it is missing or invalid."""
    pattern = r"\A([0-9]{4})([0-9]{2})([0-9]{2})_([0-9]{2})([0-9]{2})([0-9]{2})_"
    prefix = substring(file_name, 1, STAMP_LENGTH)
    return when(
        prefix.rlike(pattern),
        utc.parse(regexp_replace(prefix, pattern, "$1-$2-$3T$4:$5:$6Z")),
    )


def deterministic_uuid(key: ColumnOrName, timestamp: ColumnOrName) -> Column:
    """Derive a version 8 UUID from a key and timestamp, so retries and reruns produce the same name."""
    digest = sha2(concat_ws("@", key, unix_micros(timestamp)), 256)
    return regexp_replace(
        digest, r"\A(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-8$3-a$4-$5"
    )


def form_decode(encoded: ColumnOrName) -> Column:
    """URL-decode ``+`` and ``%XX`` once, without failing on malformed input.

    A ``%`` that does not start a valid escape is preserved, and each invalid UTF-8 sequence becomes U+FFFD.
    """
    encoded = column(encoded)
    escaped = regexp_replace(encoded, "%(?![0-9A-Fa-f]{2})", "%25")
    # Unicode treats an encoded surrogate as three invalid sequences, but the JVM treats it as one.
    escaped = regexp_replace(escaped, "(?i)%ED(?=%[AB])", "%FF")
    return when(
        encoded.contains("%") | encoded.contains("+"), url_decode(escaped)
    ).otherwise(encoded)


def _segment_from_right(key: ColumnOrName, position: int) -> Column:
    return substring_index(substring_index(key, "/", -position), "/", 1)
