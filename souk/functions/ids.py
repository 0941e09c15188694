"""Deterministic ids.

New rows get ids derived from a natural key, so a rerun after a failure or a
restart produces the same ids (random UUIDs would not).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def derived_id(kind: str, *keys: Column) -> Column:
    """A UUID-shaped id from SHA-256 of the kind and the key columns."""
    h = F.sha2(F.concat_ws("\u001f", F.lit(kind), *[k.cast("string") for k in keys]), 256)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def token_hash(raw: Column) -> Column:
    """Lower-case hex SHA-256 of a raw token, as stored in refresh_tokens.token_hash."""
    return F.sha2(raw, 256)
