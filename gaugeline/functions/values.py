"""SQL expressions for production codes, keys and measures."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from gaugeline.functions.sql import literal, quoted

CODE_PATTERN = r"\A[A-Z]{2}[0-9]{3}\z"
# Also accepts non-ASCII digits and a single trailing line feed.
LENIENT_CODE_PATTERN = r"(?Ud)^[A-Z]{2}\d{3}$"
STAGING_PREFIX = "stg_"

_MD5_BLOCK_TEXT = 55
_MD5_PATTERN = r"\A[0-9a-f]{32}\z"
_CORRECTABLE_PATTERN = r"\A[\W_]*+(?:[A-Za-z][\W_]*+){2}(?:[0-9][\W_]*+){3}\z"
_NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
# Numbers this short cannot overflow, so they are known to be finite without a cast.
_SHORT_NUMBER_PATTERN = r"\A-?+[0-9]{1,20}+\.?+[0-9]{0,20}+\z"


def is_well_formed(code: str, pattern: str = CODE_PATTERN) -> str:
    """Whether a production code is two ASCII capitals and three ASCII digits. Never null."""
    return f"coalesce(CAST({code} AS STRING) RLIKE {literal(pattern)}, false)"


def normalize_code(text: str) -> str:
    """Keep only ASCII letters and digits and uppercase them. Null if the result is not a valid code."""
    normalized = f"upper(regexp_replace({text}, '[^A-Za-z0-9]', ''))"
    return f"IF({text} RLIKE {literal(_CORRECTABLE_PATTERN)}, {normalized}, NULL)"


def staging_table_name(code: str) -> str:
    return f"concat({literal(STAGING_PREFIX)}, {code})"


def is_complete(columns: Iterable[str]) -> str:
    """Check that all the given columns are non-null."""
    return (
        "(" + " AND ".join(f"{quoted(column)} IS NOT NULL" for column in columns) + ")"
    )


def is_number(text: str) -> str:
    """Check that text is a finite decimal number. A plain cast would also accept `1d`, `0x1p3` and `inf`."""
    return (
        f"({text} RLIKE {literal(_SHORT_NUMBER_PATTERN)} "
        f"OR {text} RLIKE {literal(_NUMBER_PATTERN)} AND abs(try_cast({text} AS DOUBLE)) < double('inf'))"
    )


def to_number(text: str) -> str:
    """Cast text to a double, or null if it is not a finite decimal number."""
    return f"IF({is_number(text)}, try_cast({text} AS DOUBLE), NULL)"


def ascii_lower(text: str) -> str:
    """Lowercase A to Z only, so that non-ASCII letters never map to ASCII ones."""
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def concat_columns(columns: Sequence[str], separator: str = "") -> str:
    """Concatenate columns as strings. Nulls become empty strings, so their separators are preserved."""
    parts = ", ".join(
        f"coalesce(CAST({quoted(column)} AS STRING), '')" for column in columns
    )
    return f"concat_ws({literal(separator)}, {parts})"


def surrogate_key(columns: Sequence[str], separator: str = "") -> str:
    """Build a production row's id: the hex MD5 of its concatenated, untruncated key columns."""
    return f"md5({concat_columns(columns, separator)})"


def unhashed_key(columns: Sequence[str], separator: str = "") -> str:
    """Build a compressible binary equivalent of `surrogate_key`.

    Key text that fits in one MD5 block is prefixed with `=` and left unhashed. Longer text is hashed.
    """
    text = concat_columns(columns, separator)
    return f"binary(IF(octet_length({text}) <= {_MD5_BLOCK_TEXT}, concat('=', {text}), md5({text})))"


def hashed_key(unhashed: str) -> str:
    """Convert an `unhashed_key` to the corresponding `surrogate_key`."""
    text = f"string({unhashed})"
    return f"IF(startswith({text}, '='), md5(substring({text}, 2)), {text})"


def packed_key(key: str) -> str:
    """Encode an id as binary without collisions: 16 bytes for a `surrogate_key`, more for any other id."""
    text = f"CAST({key} AS STRING)"
    return f"IF({text} RLIKE {literal(_MD5_PATTERN)}, unhex({text}), binary(concat(repeat('=', 17), {text})))"


def truncate(column: str, width: int) -> str:
    """Truncate the named column to `width` code points."""
    return f"substring(CAST({quoted(column)} AS STRING), 1, {width})"


def row_mean(columns: Sequence[str]) -> str:
    """Compute the row-wise mean of the given columns, or null if any of them is null."""
    total = " + ".join(f"CAST({quoted(column)} AS DOUBLE)" for column in columns)
    return f"(({total}) / {len(columns)}D)"
