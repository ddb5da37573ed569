"""JSON text built with Spark's own encoders.

Documents are assembled as text on the executors. Values are encoded with
``to_json`` (strings escaped, numbers in Java's shortest form), and structs are
written with null members kept, so a reader sees explicit ``null`` rather than
a missing key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Write null struct members instead of dropping them.
KEEP_NULLS = {"ignoreNullFields": "false"}

# One JSON array of strings and nulls. Possessive repetition never goes back, so
# texts of any length are matched in one pass and without deep recursion.
_SPACE = r"[ \t\r\n]*+"
_ITEM = rf'(?:null|"[^"\\]*+(?:\\.[^"\\]*+)*+"){_SPACE}'
STRINGS_PATTERN = rf"^{_SPACE}\[{_SPACE}(?:{_ITEM}(?:,{_SPACE}{_ITEM})*+)?\]{_SPACE}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_json_array(c: Column | str) -> Column:
    """An array column as JSON array text; null elements become ``null``."""
    return F.to_json(_col(c), KEEP_NULLS)


def encode_json(c: Column | str) -> Column:
    """A struct, map or array column as JSON text, keeping nulls."""
    return F.to_json(_col(c), KEEP_NULLS)


def json_string(c: Column | str) -> Column:
    """A scalar column as one JSON value: a quoted, escaped string or ``null``.

    ``to_json`` accepts only containers, so the value is wrapped in a one-element
    array and the brackets are cut off again.
    """
    text = F.to_json(F.array(_col(c)), KEEP_NULLS)
    return text.substr(F.lit(2), F.length(text) - 2)


def json_members(record: Column) -> Column:
    """The text ``"name":<value>,...`` of a struct's members, without the braces around them."""
    text = F.to_json(record, KEEP_NULLS)
    return text.substr(F.lit(2), F.length(text) - 2)


def json_member(name: str, c: Column | str) -> Column:
    """The text ``"name":<value>`` for one member of a JSON object."""
    return json_members(F.struct(_col(c).alias(name)))


def is_json_array(text: Column) -> Column:
    """True for text that is one JSON array and nothing else.

    Spark's parsers stop after the first value. With a second value appended and both
    put in brackets, text after the array changes the number of values.
    """
    return text.rlike(r"^\s*\[") & F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("\n,0]"))) == 2, F.lit(False))


def decode_json_string_array(c: Column | str, what: str = "JSON array") -> Column:
    """Parse JSON array text whose elements are strings or nulls.

    Anything else (invalid JSON, an object, numbers, nested arrays) fails the job with
    an error quoting the text, instead of being coerced silently: Spark's parser would
    turn other elements into strings, so a pattern checks what the elements are.
    """
    text = _col(c)
    strings = F.when(text.rlike(STRINGS_PATTERN), F.from_json(text, "array<string>"))
    failed = F.raise_error(F.concat(F.lit(f"not a {what} of strings: "), text)).cast("array<string>")
    return F.when(text.isNotNull(), F.coalesce(strings, failed))


def array_or_empty_string(arr: Column | str) -> Column:
    """A list as JSON array text, or the text of an empty JSON string where the list is null.

    JSON allows a member to be a string in one object and an array in another, which
    Spark's columns do not, so such a member is carried as text.
    """
    return F.coalesce(encode_json_array(arr), F.lit('""'))
