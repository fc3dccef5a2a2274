"""Parsing of the raw text fields of transaction files."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Leading and trailing white space (space, tab, line breaks) around ids and amounts.
_EDGE_SPACE = " \t\n\r\f\v"
# A plain decimal between white space: optional minus sign, digits, optionally a point and digits.
PLAIN_DECIMAL = r"^[ \t\n\r\f\x0B]*-?[0-9]+(\.[0-9]+)?[ \t\n\r\f\x0B]*\z"
# Accepted timestamp layouts: 'yyyy-MM-dd HH:mm:ss' or a bare 'yyyy-MM-dd'.
_DATE_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})( ([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9]))?\z"
# Daily file names: transactions_{yyyy-MM-dd}_{feed}.csv
FILE_NAME = r"(transactions_([0-9]{4}-[0-9]{2}-[0-9]{2})_[^/]*\.csv)"


def strip_space(c: Column) -> Column:
    """Remove white space at both ends; ``trim`` alone would leave tabs."""
    return F.btrim(c, F.lit(_EDGE_SPACE))


def is_plain_decimal(text: Column) -> Column:
    """True when the text, stripped, is a plain decimal number; null input gives false."""
    return F.coalesce(text.rlike(PLAIN_DECIMAL), F.lit(False))


def parse_amount(text: Column) -> Column:
    """Exact decimal value of a plain-decimal amount, else null.

    Values too large for 20 integer digits come back as an out-of-range sentinel so
    that range checks reject them rather than treat them as unparseable.
    """
    value = text.try_cast("decimal(38,18)")  # the cast ignores white space at both ends
    largest = Decimal("9" * 20)
    huge = F.when(text.contains("-"), F.lit(-largest)).otherwise(F.lit(largest)).cast("decimal(38,18)")
    return F.when(is_plain_decimal(text), F.coalesce(value, huge))


def parse_timestamp(text: Column) -> Column:
    """A valid 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-dd' (midnight) as timestamp_ntz, else null.

    The pattern admits only those two layouts; the cast then rejects impossible
    dates such as 2025-02-30.
    """
    return F.when(F.coalesce(text.rlike(_DATE_TIME), F.lit(False)), text.try_cast("timestamp_ntz"))


def with_parsed(lines: DataFrame, amount: str, moment: str) -> DataFrame:
    """Lines with the parsed ``amount`` and ``transaction_date`` as columns of these names.

    The values come out of a generated row, so filters and columns that use them read them
    instead of parsing the text again.
    """
    values = F.struct(parse_amount(F.col("amount")).alias(amount),
                      parse_timestamp(F.col("transaction_date")).alias(moment))
    return lines.select("*", F.inline(F.array(values)))


def file_name(path: Column) -> Column:
    """The daily file name found in a path or a source_file value."""
    return F.regexp_extract(path, FILE_NAME, 1)


def run_date(source_file: Column) -> Column:
    """The run date written in a daily file name."""
    return F.try_to_date(F.regexp_extract(source_file, FILE_NAME, 2), "yyyy-MM-dd")


def breakdown_text(counts: Column) -> Column:
    """A type -> count map as the dictionary text the fact table stores, e.g.
    ``{'DEPOSIT': 3, 'TRANSFER': 12}``; null stays null."""
    entries = F.transform(F.map_entries(counts),
                          lambda e: F.concat(F.lit("'"), e["key"], F.lit("': "), e["value"].cast("string")))
    return F.when(counts.isNotNull(), F.concat(F.lit("{"), F.array_join(entries, ", "), F.lit("}")))


def ntz_literal(moment) -> Column:
    """A naive datetime as a timestamp_ntz literal, independent of any time zone."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
