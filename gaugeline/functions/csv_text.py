"""SQL expressions that parse CSV text into records and fields.

Spark's CSV source applies one schema to all files, and cannot distinguish a missing field from an
empty one or detect an unterminated quote. Ingestion needs all three, so it uses its own parser:

- Commas separate fields, and LF, CRLF or CR ends a record. Nothing is trimmed.
- A field that starts with a quote may contain commas, line breaks and doubled quotes. Text after its
  closing quote is also part of the field. Any other quote is treated literally.
- Lines containing only spaces and tabs are skipped.
"""

from __future__ import annotations

from gaugeline.functions.sql import literal, literal_list

# Tokens treated as null, matching the default NA values in pandas.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers keep matching linear in time and avoid stack growth, regardless of field length.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_RECORD_TEXT = rf'(?:[^"\r\n]++|(?<![^,\r\n])"{_INSIDE_QUOTES}"?|")++'
_BLANK_LINES = r"(?:[ \t]*+[\r\n])*+"
_FIELD_AND_COMMA = rf'((?:"{_INSIDE_QUOTES}")?+[^,]*+),'
_QUOTED_FIELD = rf'(?s)\A"({_INSIDE_QUOTES})"(.*)'

# Matches one CSV record. A record with an unterminated quote extends to the end of the text.
RECORD_PATTERN = rf"(?<![^\r\n])(?=[ \t]*+[^\r\n]){_RECORD_TEXT}"


def split_records(text: str) -> str:
    """Split CSV text into an array of raw records, with quotes preserved."""
    return f"regexp_extract_all({text}, {literal(RECORD_PATTERN)}, 0)"


def extract_first_record(text: str) -> str:
    return f"regexp_extract({text}, {literal(RECORD_PATTERN)}, 0)"


def split_record_chunks(text: str, chunk_size: int) -> str:
    """Split CSV text into consecutive chunks of `chunk_size` records. The last chunk may be smaller."""
    pattern = rf"\G(?:{_BLANK_LINES}{_RECORD_TEXT}){{1,{chunk_size}}}+"
    return f"regexp_extract_all({text}, {literal(pattern)}, 0)"


def parse_fields(record: str) -> str:
    """Parse a record into an array of unquoted fields."""
    quoted_text, suffix = (
        f"regexp_extract(raw, {literal(_QUOTED_FIELD)}, {group})" for group in (1, 2)
    )
    return f"""IF(
        contains({record}, '"'),
        transform(
            regexp_extract_all(concat({record}, ','), {literal(_FIELD_AND_COMMA)}, 1),
            raw -> IF(startswith(raw, '"'), concat(replace({quoted_text}, '""', '"'), {suffix}), raw)),
        split({record}, ','))"""


def missing_as_null(fields: str) -> str:
    return f"transform({fields}, field -> IF(field IN ({literal_list(MISSING_TOKENS)}), NULL, field))"


def pad_fields(fields: str, width: str) -> str:
    """Right-pad an array of fields with nulls to `width` elements."""
    return f"concat({fields}, array_repeat(CAST(NULL AS STRING), {width} - size({fields})))"
