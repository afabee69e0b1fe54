"""Derive game attributes from game IDs and matchup strings."""

from functools import cache
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    contains,
    create_map,
    instr,
    lit,
    reverse,
    size,
    split,
    substr,
    substring,
    substring_index,
    try_element_at,
    when,
)

from boxmart.functions.text import strip_whitespace

# Maps the three-digit game ID prefix to its game type.
GAME_TYPES = {
    "001": "preseason",
    "002": "regular",
    "003": "allstar",
    "004": "playoffs",
    "005": "playin",
    "006": "nba_cup_final",
}
# Exhibition games are excluded from the warehouse because they include non-league and ad hoc teams.
IN_SCOPE_PREFIXES = ("002", "004", "005", "006")

# Separators for the two matchup formats: 'HOME vs. AWAY' and 'AWAY @ HOME'.
HOME_SEPARATOR = " vs. "
AWAY_SEPARATOR = " @ "


def _game_type_prefix(game_id: Column | str) -> Column:
    return substring(game_id, 1, 3)


def in_scope(game_id: Column | str) -> Column:
    """Return whether the game's type is included in the warehouse."""
    return _game_type_prefix(game_id).isin(*IN_SCOPE_PREFIXES)


def game_type(game_id: Column | str) -> Column:
    """Map any game ID to its game type. Unknown prefixes are kept in the label, e.g. 'unknown_099'."""
    prefix = _game_type_prefix(game_id)
    types_by_prefix = create_map(*map(lit, chain.from_iterable(GAME_TYPES.items())))
    return coalesce(
        try_element_at(types_by_prefix, prefix), concat(lit("unknown_"), prefix)
    )


def season_type(game_id: Column | str) -> Column:
    """Return the game's warehouse season type, or 'unknown' if it is out of scope."""
    return when(in_scope(game_id), game_type(game_id)).otherwise("unknown")


def is_home_first(matchup: Column | str) -> Column:
    """Return whether the matchup uses the 'HOME vs. AWAY' format."""
    return contains(matchup, lit(HOME_SEPARATOR))


def home_abbreviation(matchup: Column | str) -> Column:
    """Extract the home team abbreviation verbatim, or null if the matchup matches neither format.

    Both rows of a game may have the same matchup, so the format does not indicate whether a row's team is at home.
    """
    separator_pos = instr(matchup, AWAY_SEPARATOR)
    after_separator = when(
        separator_pos > 0,
        substring_index(
            substr(matchup, separator_pos + len(AWAY_SEPARATOR)), AWAY_SEPARATOR, 1
        ),
    )
    return when(
        is_home_first(matchup), substring_index(matchup, HOME_SEPARATOR, 1)
    ).otherwise(after_separator)


def split_matchup(matchup: Column | str) -> tuple[Column, Column]:
    """Split a matchup into trimmed (home, away) columns. Both are null unless there are exactly two parts."""
    away_first = split(matchup, rf"\Q{AWAY_SEPARATOR}\E")
    home_first = split(matchup, rf"\Q{HOME_SEPARATOR}\E")
    parts = when(is_home_first(matchup), home_first).otherwise(reverse(away_first))
    pair = when(size(parts) == 2, parts)
    return strip_whitespace(pair[0]), strip_whitespace(pair[1])


@cache
def venue() -> Column:
    """Map the is_home column to 'Home' or 'Away'."""
    return when(col("is_home"), "Home").otherwise("Away").alias("venue")
