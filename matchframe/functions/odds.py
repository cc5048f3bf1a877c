"""Parse bookmaker odds strings into numeric columns.

A spread is the number of points added to a side's margin, so favourites have a negative one. A
moneyline is the price of an outright win: American odds (-150, +130) in the input, decimal odds in
the output.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchframe.functions.numbers import PLAIN_NUMBER, UNSIGNED_NUMBER, to_number

# The price is the last four characters of a quote. Stripping a negative four-digit price leaves
# a trailing minus sign.
_PRICE_LENGTH = 4
_TOKEN_START = r"(?:\A|,) *"
_TOKEN_END = r"(?=,|\z)"
_PRICE = rf"[^,]{{0,{_PRICE_LENGTH - 1}}}[^, ] *{_TOKEN_END}"
_SPREAD_TOKEN = rf"{_TOKEN_START}({PLAIN_NUMBER})-?{_TOKEN_END}"
_MONEYLINE_TOKEN = rf"{_TOKEN_START}({PLAIN_NUMBER}) *{_TOKEN_END}"


def decimal_odds(price: Column) -> Column:
    """Convert American odds to decimal odds, e.g. +150 to 2.5 and -200 to 1.5."""
    return F.when(price > 0, (100 + price) / 100).when(price < 0, 1 + 100 / -price)


def spread_quotes(text: Column) -> Column:
    """Parse the spreads from a string like "-3½-110,PK-105,OFF", skipping invalid tokens."""
    lines = F.replace(
        _replace_half_symbol(F.regexp_replace(text, _PRICE, "")),
        F.lit("PK"),
        F.lit("0"),
    )
    return _numbers(lines, _SPREAD_TOKEN)


def moneyline_quotes(text: Column) -> Column:
    """Parse American odds from a string like "-150,-,+130", skipping invalid tokens."""
    return F.array_remove(_numbers(text, _MONEYLINE_TOKEN), 0.0)


def extreme_quote(quotes: Column) -> Column:
    """Return the largest absolute quote across bookmakers, negated if all quotes are negative."""
    low = F.array_min(quotes)
    high = F.array_max(quotes)
    return F.when(high < 0, low).otherwise(F.greatest(F.abs(high), F.abs(low)))


def best_quote(quotes: Column) -> Column:
    """Return the most favourable (highest) spread or decimal odds across bookmakers."""
    return F.array_max(quotes) + 0.0


def quote_count(quotes: Column) -> Column:
    """Count the bookmaker quotes, returning 0 for null input."""
    return F.coalesce(F.array_size(quotes), F.lit(0))


def extract_side_cells(text: Column, side: str) -> Column:
    """Extract one side's cells from alternating away/home lines as a comma-separated string."""
    parity = ("away", "home").index(side)
    cells = F.filter(F.split(text, "\n"), lambda _, index: index % 2 == parity)
    return F.array_join(cells, ",")


def extract_opening_total_line(opener: Column) -> Column:
    """Extract the over/under line from an opening quote like "O 221½"."""
    return F.substr(opener, F.lit(3))


def extract_closing_total_line(text: Column) -> Column:
    """Extract the first available bookmaker's over/under line from cells like "221½-110"."""
    lines = F.transform(F.split(text, "\n"), _strip_price)
    return F.get(F.array_remove(lines, ""), 0)


def parse_total_points(line: Column) -> Column:
    """Parse an over/under line like "221½" as a double."""
    return to_number(_replace_half_symbol(line), UNSIGNED_NUMBER)


def parse_feed_number(text: Column) -> Column:
    """Parse a number from the fixture feed, allowing padding and the Unicode minus sign."""
    return to_number(F.translate(F.trim(text), "\N{MINUS SIGN}", "-"))


def parse_feed_spread(text: Column) -> Column:
    """Parse a spread from the fixture feed, treating "pk" (pick'em) as 0."""
    return F.when(F.lower(F.trim(text)) == "pk", 0.0).otherwise(parse_feed_number(text))


def _numbers(text: Column, token: str) -> Column:
    return F.regexp_extract_all(text, F.lit(token)).cast("array<double>")


def _strip_price(token: Column) -> Column:
    return F.left(token, F.length(token) - _PRICE_LENGTH)


def _replace_half_symbol(text: Column) -> Column:
    return F.replace(text, F.lit("½"), F.lit(".5"))
