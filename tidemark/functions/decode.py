"""Native column expressions that decode change-data-capture values.

Change events carry integers and decimals as base64 text of a big-endian
two's-complement unscaled integer, and dates and timestamps as epoch counts.
Everything here is a plain Catalyst expression (no Python UDF), so decoding
stays inside whole-stage code generation and is exact up to 38 digits.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Canonical base64 with padding; Spark's unbase64 would also accept unpadded text.
BASE64_PATTERN = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"

_TWO_POW_64 = "CAST('18446744073709551616' AS DECIMAL(38,0))"
_STAGE_IDS = itertools.count()


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def checked_unbase64(text: Column | str) -> Column:
    """Decode base64 text to bytes; NULL stays NULL, malformed text raises."""
    t = _col(text)
    return (
        F.when(t.isNull(), F.lit(None).cast("binary"))
        .when(t.rlike(BASE64_PATTERN), F.unbase64(t))
        .otherwise(F.raise_error(F.concat(F.lit("malformed base64 value: "), t)).cast("binary"))
    )


def twos_complement_text_from_hex(h: Column) -> Column:
    """Signed decimal text of upper-case hex of big-endian two's-complement bytes (up to 16 bytes).

    Up to 8 bytes go through a sign-extended 64-bit ``conv``; longer values are
    split into two unsigned 64-bit halves recombined in DECIMAL(38,0). ``h``
    is referenced several times, so pass a column reference, not a computed
    expression (see :func:`with_decoded_decimals`).
    """
    negative = F.substring(h, 1, 1) >= F.lit("8")
    short = F.conv(
        F.when(negative, F.lpad(h, 16, "F")).otherwise(F.lpad(h, 16, "0")), 16, -10
    )
    magnitude_hex = F.lpad(
        F.when(negative, F.translate(h, "0123456789ABCDEF", "FEDCBA9876543210")).otherwise(h),
        32,
        "0",
    )
    hi = F.conv(F.substring(magnitude_hex, 1, 16), 16, 10).cast("decimal(38,0)")
    lo = F.conv(F.substring(magnitude_hex, 17, 16), 16, 10).cast("decimal(38,0)")
    unsigned = hi * F.expr(_TWO_POW_64) + lo
    long_text = F.when(
        negative, F.concat(F.lit("-"), (unsigned + F.lit(1)).cast("string"))
    ).otherwise(unsigned.cast("string"))
    return (
        F.when(h.isNull(), F.lit(None).cast("string"))
        .when(F.length(h) <= 16, short)
        .when(F.length(h) <= 32, long_text)
        .otherwise(F.raise_error(F.lit("decimal wider than 16 bytes")).cast("string"))
    )


def hex_of_base64(b64: Column | str) -> Column:
    """Upper-case hex of base64 text, validating it first."""
    return F.hex(checked_unbase64(b64))


def integer_text(b64: Column | str) -> Column:
    """Decimal text of a base64 two's-complement integer ('/w==' is '-1').

    Convenient for single values; for many columns or large tables use
    :func:`with_decoded_decimals`, which evaluates each step once.
    """
    return twos_complement_text_from_hex(hex_of_base64(b64))


def place_decimal_point(int_text: Column, scale: Column | int) -> Column:
    """Insert a decimal point ``scale`` digits from the right of integer text.

    Works on text so it is exact for any precision; the result has exactly
    ``scale`` fraction digits and no exponent ('348000' with scale 4 is '34.8000').
    """
    s = F.lit(scale) if isinstance(scale, int) else scale
    negative = int_text.startswith("-")
    digits = F.when(negative, F.substring_index(int_text, "-", -1)).otherwise(int_text)
    width = F.greatest(F.length(digits), s + F.lit(1))
    padded = F.lpad(digits, width, "0")
    int_part = F.substring(padded, F.lit(1), width - s)
    frac_part = F.substring(padded, width - s + F.lit(1), s)
    sign = F.when(negative, F.lit("-")).otherwise(F.lit(""))
    return (
        F.when(int_text.isNull(), F.lit(None).cast("string"))
        .when(s <= 0, int_text)
        .otherwise(F.concat(sign, int_part, F.lit("."), frac_part))
    )


def decimal_text(b64: Column | str, scale: Column | int) -> Column:
    """Exact decimal text of a Connect Decimal ('NRnA' with scale 4 is '348.0000')."""
    return place_decimal_point(integer_text(b64), scale)


def decimal_value(b64: Column | str, precision: int, scale: int) -> Column:
    """Connect Decimal decoded to DECIMAL(precision, scale), exactly."""
    return decimal_text(b64, scale).cast(f"decimal({precision},{scale})")


def with_decoded_decimals(df: DataFrame, specs) -> DataFrame:
    """Decode several base64 decimal columns of ``df`` in staged projections.

    ``specs`` is a list of ``(source, target, scale, cast_to)``: ``scale`` None
    gives integer text, otherwise exact decimal text with that many fraction
    digits (an int or a column name holding it); ``cast_to`` optionally casts
    the text. Each stage is its own projection, and the optimizer keeps a
    computed column that is read several times instead of copying it into
    every use, so each value is unbase64-ed and converted once per row.
    """
    specs = list(specs)
    if not specs:
        return df
    tag = f"__dec{next(_STAGE_IDS)}"
    df = df.withColumns({f"{tag}_h{i}": hex_of_base64(F.col(src)) for i, (src, _, _, _) in enumerate(specs)})
    df = df.withColumns({f"{tag}_t{i}": twos_complement_text_from_hex(F.col(f"{tag}_h{i}")) for i in range(len(specs))})
    out = {}
    for i, (_, dst, scale, cast_to) in enumerate(specs):
        t = F.col(f"{tag}_t{i}")
        if scale is not None:
            t = place_decimal_point(t, F.col(scale) if isinstance(scale, str) else scale)
        out[dst] = t.cast(cast_to) if cast_to else t
    df = df.withColumns(out)
    return df.drop(*[f"{tag}_{k}{i}" for i in range(len(specs)) for k in ("h", "t")])


def epoch_days_to_date(days: Column | str) -> Column:
    return F.date_from_unix_date(_col(days).cast("int"))


def epoch_millis_to_date(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond count, independent of the session zone."""
    return F.date_from_unix_date(F.floor(_col(ms).cast("bigint") / F.lit(86400000)).cast("int"))


def epoch_millis_to_timestamp(ms: Column | str) -> Column:
    return F.timestamp_millis(_col(ms).cast("bigint"))


def epoch_micros_to_timestamp(us: Column | str) -> Column:
    return F.timestamp_micros(_col(us).cast("bigint"))


def _utc_text(count: Column, per_second: int, frac_digits: int) -> Column:
    per_day = 86400 * per_second
    day = F.floor(count / F.lit(per_day)).cast("int")
    rest = F.pmod(count, F.lit(per_day))
    secs = F.floor(rest / F.lit(per_second))
    frac = F.pmod(rest, F.lit(per_second))

    def two(x: Column) -> Column:
        return F.lpad(x.cast("bigint").cast("string"), 2, "0")

    return F.concat(
        F.date_from_unix_date(day).cast("string"),
        F.lit(" "),
        two(F.floor(secs / 3600)),
        F.lit(":"),
        two(F.floor(F.pmod(secs, F.lit(3600)) / 60)),
        F.lit(":"),
        two(F.pmod(secs, F.lit(60))),
        F.lit("."),
        F.lpad(frac.cast("bigint").cast("string"), frac_digits, "0"),
    )


def epoch_millis_utc_text(ms: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss.SSS' in UTC, computed arithmetically (no session zone)."""
    c = _col(ms).cast("bigint")
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(_utc_text(c, 1000, 3))


def epoch_micros_utc_text(us: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss.SSSSSS' in UTC."""
    c = _col(us).cast("bigint")
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(_utc_text(c, 1000000, 6))
