"""Column expressions for metric ids and route ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UUID_PATTERN = r"\A[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\z"
_ROUTE_NUMBER_PATTERN = r"\A[0-9]{1,18}\z"


def canonical_uuid(text: Column) -> Column:
    """Normalize a UUID to lowercase; return null if the text is not a valid UUID."""
    return F.when(text.rlike(_UUID_PATTERN), F.lower(text))


def stable_uuid(*parts: Column | str) -> Column:
    """Build a deterministic name-based UUID (version 3 layout), so task retries assign the same id to a row."""
    digest = F.md5(F.concat_ws("\x1f", *parts))
    with_version = F.concat(F.lit("3"), digest.substr(14, 3))
    with_variant = F.concat(F.lit("8"), digest.substr(18, 3))
    return F.concat_ws(
        "-",
        digest.substr(1, 8),
        digest.substr(9, 4),
        with_version,
        with_variant,
        digest.substr(21, 12),
    )


def ordered_uuid(sort_key: Column, *parts: Column | str) -> Column:
    """Build a name-based UUID (version 8 layout) that sorts lexicographically by its 64-bit ``sort_key`` prefix."""
    prefix = F.lower(F.lpad(F.hex(sort_key.bitwiseXOR(F.lit(-(2**63)))), 16, "0"))
    digest = F.md5(F.concat_ws("\x1f", *parts))
    with_version = F.concat(F.lit("8"), prefix.substr(13, 3))
    with_variant = F.concat(F.lit("8"), prefix.substr(16, 1), digest.substr(1, 2))
    return F.concat_ws(
        "-",
        prefix.substr(1, 8),
        prefix.substr(9, 4),
        with_version,
        with_variant,
        digest.substr(3, 12),
    )


def route_number(route_id: Column) -> Column:
    """Cast a route id of 1 to 18 ASCII digits to a long; return null for any other text."""
    return F.when(route_id.rlike(_ROUTE_NUMBER_PATTERN), route_id.try_cast("long"))
