"""Scalar functions on shot columns, written as native Column expressions.

They run inside whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped around product codes: the characters Python's
# ``str.isspace`` accepts (ASCII controls 9-13 and 28-31, U+0085, and every
# Unicode space separator such as U+00A0 and U+3000).
_WS = r"[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]"

# Decimal text, optionally signed, with optional surrounding spaces.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"

# A shot time as text: 'YYYY-MM-DD HH:MM:SS' with an optional fraction.
SHOT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def not_header(idx="idx") -> Column:
    """True for shot rows; false for the repeated header rows (``idx = 'idx'``).

    NULL ids are kept (pandas ``!=`` keeps missing values).
    """
    return ~_c(idx).eqNullSafe(F.lit("idx"))


def clean_product(col="Additional_Info_1") -> Column:
    """Product code with surrounding Unicode white space removed."""
    return F.regexp_replace(_c(col), f"^{_WS}+|{_WS}+$", "")


def nan_to_null(col) -> Column:
    """NaN becomes NULL; Spark would otherwise sort NaN above every number."""
    c = _c(col)
    return F.nanvl(c, F.lit(None).cast("double"))


def parse_decimal(col) -> Column:
    """Decimal text to double; any other text (``''``, ``err``, ``NaN``) is NULL."""
    c = _c(col)
    return F.when(c.rlike(DECIMAL_PATTERN), F.trim(c).try_cast("double"))


def expand_thousands(col) -> Column:
    """Numbers with a thousands suffix: ``'1.5K'`` is 1500, ``'2 k'`` 2000, ``'7'`` 7.

    Text with a K or k loses it and its spaces and is multiplied by 1000;
    text that does not parse is NULL.
    """
    c = _c(col)
    stripped = F.regexp_replace(c, r"[Kk ]", "")
    return F.when(c.rlike("[Kk]"), parse_decimal(stripped) * F.lit(1000.0)).otherwise(parse_decimal(c))


def parse_time(col) -> Column:
    """``'YYYY-MM-DD HH:MM:SS[.fff]'`` in UTC to a timestamp; other text is NULL."""
    c = _c(col)
    return F.when(c.rlike(SHOT_TIME_PATTERN), c.try_cast("timestamp"))


def to_epoch_seconds(col) -> Column:
    """Timestamp to epoch seconds as a double (microsecond precision)."""
    return F.unix_micros(_c(col)).cast("double") / F.lit(1e6)


def from_epoch_seconds(col) -> Column:
    """Epoch seconds (double) to a timestamp."""
    return F.timestamp_micros(F.round(_c(col) * F.lit(1e6)).cast("long"))


def extended_json_time(col) -> Column:
    """Extended-JSON time text to a timestamp kept to the millisecond.

    Accepts ``{"$date": ms}``, ``{"$date": "ISO-8601"}`` and
    ``{"$date": {"$numberLong": "ms"}}``; anything else is NULL.
    """
    inner = F.from_json(_c(col), "struct<`$date`: string>").getField("$date")
    long_ms = F.from_json(inner, "struct<`$numberLong`: string>").getField("$numberLong")
    as_ms = (
        F.when(inner.rlike(r"^-?\d+$"), inner.try_cast("long"))
        .when(inner.startswith("{"), F.when(long_ms.rlike(r"^-?\d+$"), long_ms.try_cast("long")))
    )
    iso = F.when(~inner.rlike(r"^-?\d+$") & ~inner.startswith("{"),
                 F.unix_millis(inner.try_cast("timestamp")))
    return F.timestamp_millis(F.coalesce(as_ms, iso))


def machine_number(col="Machine_Name", excluded=("7", "6i")) -> Column:
    """Report machine number: ``''`` is 25, excluded names are NULL, anything
    else (NULL included) is 6."""
    c = _c(col)
    return (
        F.when(c.isin(*excluded), F.lit(None).cast("int"))
        .when(c == "", F.lit(25))
        .otherwise(F.lit(6))
    )


def machine_code(col="Machine_Name") -> Column:
    """Scoring machine code: ``''`` is ``'25'``, ``'6'`` or NULL is ``'6'``;
    other names are NULL (not scored)."""
    c = _c(col)
    return F.when(c == "", F.lit("25")).when(c.isNull() | (c == "6"), F.lit("6"))


def record_key(ts="TimeStamp") -> Column:
    """Serving key ``yyyy-MM-dd HH:mm:ss`` plus ``.ffffff`` when the
    microseconds are not 0."""
    c = _c(ts)
    micros = F.pmod(F.unix_micros(c), F.lit(1_000_000))
    return F.concat(
        F.date_format(c, "yyyy-MM-dd HH:mm:ss"),
        F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit("")),
    )


def slot_key(ts, suffix) -> Column:
    """Slot key such as ``2026-09-30_00:15:00_today``."""
    suffix_col = suffix if isinstance(suffix, Column) else F.lit(suffix)
    return F.concat(F.date_format(_c(ts), "yyyy-MM-dd_HH:mm:ss_"), suffix_col)


def abs_errors(a, b) -> Column:
    """Element-wise absolute differences of two arrays."""
    return F.zip_with(_c(a), _c(b), lambda x, y: F.abs(x - y))


def array_mean(a) -> Column:
    """Mean of an array of doubles (NULL if any element is NULL)."""
    arr = _c(a)
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x) / F.size(arr)


def mae(a, b) -> Column:
    """Mean absolute error of two arrays."""
    return array_mean(abs_errors(a, b))


def noise_to_label(col) -> Column:
    """Density label -1 (noise) becomes 1, everything else 0."""
    return F.when(_c(col) == -1, F.lit(1)).otherwise(F.lit(0))


def exceeds(col, threshold=0.1) -> Column:
    """Strict ``>`` flag against a threshold (column or number)."""
    t = threshold if isinstance(threshold, Column) else F.lit(threshold)
    return _c(col) > t
