"""Typing of text exports: null tokens and integral numbers.

Exports reach us as text. A field is missing when it equals one of the null
tokens below, and a count is valid only when it is plain decimal digits,
optionally written with a point and zeros (``18.0``). Anything else stops the
job, because publishing a wrong number is worse than publishing nothing.

The expressions are built from SQL text, one call each, and compile to a hash
set lookup (``InSet``) and a regular expression match per field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that mean "missing" in a CSV export: the default missing-value tokens of
# the pandas CSV reader, which the exports were designed around.
NULL_TOKENS = (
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

# Digits, optionally followed by a decimal point and nothing but zeros. Written
# without backslashes so that it reads the same under every SQL parser setting.
# A dollar sign would also match before a final line break, so the end is where no
# character follows, neither a zero nor another one.
INTEGRAL_PATTERN = "^[0-9]+([.]0*)?(?!0|[^0])"
# The same with an optional sign, for fields that may be negative.
SIGNED_PATTERN = "^-?[0-9]+([.]0*)?(?!0|[^0])"

_TOKENS_SQL = ", ".join("'" + t + "'" for t in NULL_TOKENS)


def _ref(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _text(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _null_token_sql(name: str) -> str:
    c = _ref(name)
    return f"({c} IS NULL OR {c} IN ({_TOKENS_SQL}))"


def _integral_sql(name: str, signed: bool = False) -> str:
    return f"({_ref(name)} RLIKE '{SIGNED_PATTERN if signed else INTEGRAL_PATTERN}')"


def _number_sql(name: str, dtype: str) -> str:
    """An integral text as a number, NULL where it is too large for ``dtype``."""
    return f"try_cast(try_cast({_ref(name)} AS DECIMAL(38,0)) AS {dtype})"


def is_null_token(name: str) -> Column:
    """True where the text column is missing: SQL NULL or one of ``NULL_TOKENS``."""
    return F.expr(_null_token_sql(name))


def null_tokens_to_null(name: str) -> Column:
    """The text itself, or NULL where it is a null token."""
    return F.expr(f"CASE WHEN {_null_token_sql(name)} THEN NULL ELSE {_ref(name)} END")


def is_integral_text(name: str) -> Column:
    """True where the text is an integer as an export writes it."""
    return F.expr(_integral_sql(name))


def is_bad_number(name: str, dtype: str | None = None) -> Column:
    """True where a numeric text field is neither missing nor integral, or too large for ``dtype`` if given."""
    fits = f" AND {_number_sql(name, dtype)} IS NOT NULL" if dtype else ""
    return F.expr(f"(NOT {_null_token_sql(name)} AND NOT ({_integral_sql(name)}{fits}))")


def checked_number(name: str, dtype: str) -> Column:
    """Type a field of rows without an ``is_bad_number``, for which nothing is left to check."""
    return F.expr(f"CASE WHEN NOT {_null_token_sql(name)} THEN {_number_sql(name, dtype)} END")


def integral_or_fail(name: str, dtype: str, what: str, signed: bool = False) -> Column:
    """Type an integral text field, failing the job on anything else.

    Null tokens become NULL. ``'00100123'`` reads as 100123 and ``'18.0'`` as 18.
    Any other text, and a number too large for ``dtype``, raises an error naming ``what`` and quoting the text, so the
    job stops instead of publishing a guess.
    """
    c = _ref(name)
    number = _number_sql(name, dtype)
    return F.expr(
        f"CASE WHEN {_null_token_sql(name)} THEN CAST(NULL AS {dtype}) "
        f"WHEN {_integral_sql(name, signed)} AND {number} IS NOT NULL THEN {number} "
        f"ELSE CAST(raise_error(concat({_text('not an integer in ' + what + ': ')}, {c})) AS {dtype}) END"
    )


def number_or_fail(name: str, dtype: str, what: str) -> Column:
    """Type a decimal text field (for example a coordinate), failing on bad text."""
    c = _ref(name)
    return F.expr(
        f"CASE WHEN {_null_token_sql(name)} THEN CAST(NULL AS {dtype}) "
        f"WHEN try_cast({c} AS {dtype}) IS NOT NULL THEN try_cast({c} AS {dtype}) "
        f"ELSE CAST(raise_error(concat({_text('not a number in ' + what + ': ')}, {c})) AS {dtype}) END"
    )
