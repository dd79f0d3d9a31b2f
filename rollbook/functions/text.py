"""Column expressions for string validation and normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, lower, nullif, regexp_replace, trim

from rollbook.functions.columns import ColumnOrName, as_column


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null or empty. Whitespace-only strings are not blank."""
    text = as_column(text)
    return text.isNull() | (text == "")


def is_unsuppressed(flag: ColumnOrName, *allowed: str) -> Column:
    """Check whether an opt-out flag is blank or allowed. Unexpected values count as opt-outs."""
    flag = as_column(flag)
    return flag.isNull() | flag.isin("", *allowed)


def in_domain(email: ColumnOrName, domain: str) -> Column:
    """Check whether the email ends in ``@domain``, ignoring case. Subdomains do not match."""
    return lower(email).endswith("@" + domain.lower())


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Match a regex against the entire text. Unlike ``$``, this allows no trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def is_valid_number(number: ColumnOrName, length: int) -> Column:
    """Check for exactly ``length`` digits, rejecting placeholders that repeat a single digit."""
    return is_full_match(number, rf"([0-9])(?!\1*\z)[0-9]{{{length - 1}}}")


def concat_text(*cols: ColumnOrName) -> Column:
    """Concatenate columns without a separator, skipping nulls. An empty result becomes null."""
    return nullif(concat_ws("", *cols), lit(""))


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and lowercase manually entered text for comparison."""
    return lower(trim(text))


def digits(*cols: ColumnOrName) -> Column:
    """Concatenate the ASCII digits in the columns, returning an empty string if there are none."""
    return regexp_replace(concat_ws("", *cols), "[^0-9]+", "")
