"""Stable content signatures and deterministic tickets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_signature(columns: Sequence[str | Column]) -> Column:
    """Lower-case hex SHA-256 of the compact JSON object of ``columns``, NULL fields kept.

    Names, order and types all change the result: the object is built from the
    columns in the given order and rendered by Spark's JSON writer.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return F.sha2(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}), 256)


def ticket(key: Column | str, salt: str, modulus: Column | int) -> Column:
    """Deterministic draw in [0, modulus): pmod(xxhash64(key, salt), modulus).

    ``xxhash64`` seeds with 42 and chains each argument's hash as the next seed,
    so the draw depends only on the key and the salt. NULL when the modulus is
    NULL or not positive.
    """
    k = F.col(key) if isinstance(key, str) else key
    n = F.lit(modulus) if isinstance(modulus, int) else modulus
    n = n.cast("bigint")
    return F.when(n > 0, F.pmod(F.xxhash64(k, F.lit(salt)), n))
