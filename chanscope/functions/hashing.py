"""Keyed pseudonyms and deterministic text ids as Spark column expressions.

Spark has no HMAC function, so HMAC-SHA256 is written out as in RFC 2104 with two
nested ``sha2`` calls over binary values.  Everything stays inside whole-stage code
generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_SIZE = 64  # SHA-256 block size in bytes


def _pads(key: str | bytes) -> tuple[bytes, bytes]:
    raw = key.encode("utf-8") if isinstance(key, str) else bytes(key)
    if len(raw) > _BLOCK_SIZE:
        import hashlib

        raw = hashlib.sha256(raw).digest()
    raw = raw.ljust(_BLOCK_SIZE, b"\x00")
    inner = bytes(b ^ 0x36 for b in raw)
    outer = bytes(b ^ 0x5C for b in raw)
    return inner, outer


def hmac_sha256_hex(value: Column, key: str | bytes) -> Column:
    """HMAC-SHA256 of the UTF-8 text of ``value`` as 64 lower-case hex digits.

    Integers are hashed as their decimal text; null stays null.  The derived pads
    appear as literals in query plans, so plans of pseudonymising jobs must be
    treated as secret as the key itself.
    """
    inner, outer = _pads(key)
    text = value.cast("string")
    data = F.encode(text, "UTF-8")
    inner_digest = F.unhex(F.sha2(F.concat(F.lit(inner), data), 256))
    return F.when(text.isNotNull(), F.sha2(F.concat(F.lit(outer), inner_digest), 256))


def sha256_hex(*parts: Column | str) -> Column:
    """Lower-hex SHA-256 of the parts joined by ':' (``concat_ws`` skips nulls)."""
    cols = [F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts]
    return F.sha2(F.concat_ws(":", *cols), 256)


def uuid_text(*parts: Column | str) -> Column:
    """A UUID-formatted text id derived only from ``parts``.

    The same parts always give the same id, so reruns of a job reproduce their
    ids, and different parts give different ids (up to SHA-256 collisions).  The
    version nibble is 5 and the variant bits are RFC 4122's, as for name-based
    UUIDs.
    """
    h = sha256_hex(*parts)
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("5"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )
