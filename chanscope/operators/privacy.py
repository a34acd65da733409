"""Pseudonymisation of personal identifiers and the map that reverses it.

Identifiers are replaced by keyed HMAC-SHA256 values before anything reaches the
lake.  The map from original to pseudonym is kept apart from the lake, because
whoever holds it can reverse the pseudonyms.  Channel ids stay in clear, since
the graph joins on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chanscope.functions.hashing import hmac_sha256_hex

# Personal fields of a participant row.
PARTICIPANT_FIELDS = ["user_id", "username", "first_name", "last_name", "phone"]


def _hashed(value: Column, kind: T.DataType, path: list[str], key: str) -> Column:
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda element: _hashed(element, kind.elementType, path, key))
    if not path:
        return hmac_sha256_hex(value, key)
    return value.withField(path[0], _hashed(value[path[0]], kind[path[0]].dataType, path[1:], key))


def pseudonymise(df: DataFrame, fields: list[str], key: str) -> DataFrame:
    """``df`` with each of ``fields`` replaced by its HMAC (integers as decimal text; null stays null).

    A dotted name such as ``chat.members.user_id`` reaches into structs and the elements of lists.
    """
    for field in fields:
        column, *path = field.split(".")
        df = df.withColumn(column, _hashed(F.col(column), df.schema[column].dataType, path, key))
    return df


def originals(df: DataFrame, fields: list[str]) -> DataFrame:
    """Distinct non-null values of ``fields`` as text, in one ``original`` column."""
    values = F.explode(F.array(*[F.col(f).cast("string") for f in fields]))
    return df.select(values.alias("original")).where(F.col("original").isNotNull())


def update_anonymisation_map(existing: DataFrame, new_originals: DataFrame, key: str) -> DataFrame:
    """Pairs to append: one per original not yet in ``existing``."""
    fresh = new_originals.select("original").distinct().join(existing.select("original"), "original", "left_anti")
    return fresh.select("original", hmac_sha256_hex(F.col("original"), key).alias("anonymised"))
