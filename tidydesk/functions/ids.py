"""Stable identifiers: ULID-shaped customer IDs derived from run parameters and the key.

A ULID is 26 Crockford base32 characters: 10 for a 48-bit millisecond time and 16 for 80 further
bits. Here the time is the run's fixed ``id_time`` and the 80 bits are the first 80 bits of the MD5
of ``salt|keyType|key``, so reruns and task retries give the same ID for the same key. The IDs are
not anonymisation: an unsalted hash of a phone can be guessed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's conv() writes base 32 with these digits; Crockford's alphabet leaves out I, L, O and U.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
CROCKFORD_DIGITS = "0123456789ABCDEFGHJKMNPQRSTVWXYZ"


def _base32(hex_text: Column, width: int) -> Column:
    digits = F.lpad(F.conv(hex_text, 16, 32), width, "0")
    return F.translate(digits, _CONV_DIGITS, CROCKFORD_DIGITS)


def ulid_for_key(key_type: Column, key: Column, salt: str, id_time_ms: int) -> Column:
    """26-character ID that depends only on (salt, id time, key type, key); NULL for a NULL key."""
    time_part = F.translate(F.lpad(F.conv(F.lit(str(id_time_ms)), 10, 32), 10, "0"), _CONV_DIGITS, CROCKFORD_DIGITS)
    digest = F.md5(F.concat_ws("|", F.lit(salt), key_type, key))
    bits = F.concat(_base32(F.substring(digest, 1, 10), 8), _base32(F.substring(digest, 11, 10), 8))
    return F.when(key.isNotNull() & key_type.isNotNull(), F.concat(time_part, bits))


def fallback_id(salt: str, *row_columns: Column) -> Column:
    """``ULID_`` and 32 lower-case hex digits of the MD5 of the salt and the row's content.

    Used for a customer row that arrives without an ID; equal across reruns for the same row.
    A NULL field is written as ``\\N`` so that NULL and empty text hash differently.
    """
    parts = [F.coalesce(c.cast("string"), F.lit("\\N")) for c in row_columns]
    return F.concat(F.lit("ULID_"), F.md5(F.concat_ws("\u0001", F.lit(salt), *parts)))
