"""Parsers for the two JSON response layouts, using explicit schemas.

Values are read as strings and cast later, to distinguish invalid values from a malformed structure.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_position,
    array_remove,
    array_size,
    array_union,
    concat,
    exists,
    flatten,
    forall,
    from_json,
    get,
    isnotnull,
    isnull,
    json_array_length,
    lit,
    map_keys,
    regexp_replace,
    size,
    transform,
    when,
    xxhash64,
)

from boxmart.functions.columns import record, pipe_column
from boxmart.ingest.feeds import (
    BOX_SCORES,
    GAME_FIELDS,
    PLAYER_FIELDS,
    STATISTICS_FIELDS,
    TEAM_FIELDS,
    Feed,
)

SIDES = {"home": "homeTeam", "away": "awayTeam"}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_JSON_OBJECT_SCHEMA = "map<string, string>"
# Matches the opening quote of a string that starts with a literal or escaped bracket or brace.
_QUOTE_BEFORE_BRACKET = r'"(?<!\\")(?=[\[{]|\\u00[57][bB])'


def is_nested(raw_value: Column) -> Column:
    """Check whether a value in a layout's decoded ``texts`` was a JSON object or array."""
    return raw_value.startswith("{") | raw_value.startswith("[")


def _pad_json_like_strings(body: Column) -> Column:
    """Prepend a space to JSON strings that start with a bracket or brace.

    This distinguishes them from objects and arrays, which are read as raw JSON. Cleaning trims the space later.
    """
    may_need_padding = (
        body.contains('"{') | body.contains('"[') | body.contains('"\\u00')
    )
    return when(
        may_need_padding, regexp_replace(body, _QUOTE_BEFORE_BRACKET, '" ')
    ).otherwise(body)


def _parse_json_body(body: Column, fields_ddl: str) -> Column:
    """Parse the body, returning null unless it is exactly one JSON object matching ``fields_ddl``.

    from_json ignores trailing text after the first value. To detect it, the body is parsed as an array element
    between two sentinels. These hold the body's own hash, so the body cannot forge them.
    """

    def parse_with_sentinels(body_hash: Column) -> Column:
        sentinel = concat(lit('{"seal": "'), body_hash, lit('"}'))
        envelope_json = concat(
            lit('{"parts": ['), sentinel, lit(","), body, lit(","), sentinel, lit("]}")
        )
        envelope_schema = (
            f"parts array<struct<seal: string, {fields_ddl}>>, corrupt string"
        )

        def unwrap_if_valid(parsed: Column) -> Column:
            sentinels_match = (get(parsed.parts, 0).seal == body_hash) & (
                get(parsed.parts, 2).seal == body_hash
            )
            return when(parsed.corrupt.isNull() & sentinels_match, get(parsed.parts, 1))

        return pipe_column(
            from_json(envelope_json, envelope_schema, _STRICT_JSON_OPTIONS),
            unwrap_if_valid,
        )

    return pipe_column(xxhash64(body).cast("string"), parse_with_sentinels)


@dataclass(frozen=True)
class TabularLayout:
    """Layout whose first ``resultSets`` entry has ``headers`` and a ``rowSet`` with one value per header in each row."""

    fields: list[str]

    def decode(self, body: Column) -> Column:
        """Null for another shape. Else the ``missing`` fields, and as ``texts`` each record's field values."""
        mapped_fields = lit(self.fields)

        def extract_by_header(result_set: Column) -> Column:
            field_indices = transform(
                mapped_fields,
                lambda name: array_position(result_set.headers, name).cast("int") - 1,
            )
            raw_records = pipe_column(
                field_indices,
                lambda indices: transform(
                    result_set.rowSet, lambda row: _select_by_index(row, indices)
                ),
            )
            return when(
                result_set.isNotNull(),
                record(
                    missing=array_except(mapped_fields, result_set.headers),
                    texts=raw_records,
                ),
            )

        return pipe_column(
            _pad_json_like_strings(body), self._first_result_set, extract_by_header
        )

    def field_names(self, body: Column) -> Column:
        """Return all field names in a parseable body, including unmapped ones."""
        return array_compact(self._first_result_set(body).headers)

    @staticmethod
    def _first_result_set(body: Column) -> Column:
        def null_if_invalid(result_set: Column) -> Column:
            rows_match_headers = forall(
                result_set.rowSet,
                lambda row: array_size(row) == size(result_set.headers),
            )
            return when(
                result_set.corrupt.isNull()
                & result_set.headers.isNotNull()
                & rows_match_headers,
                result_set,
            )

        # Later result sets may have any schema, so leave them as unparsed strings.
        result_set_json = get(
            _parse_json_body(body, "resultSets: array<string>").resultSets, 0
        )
        schema = "headers array<string>, rowSet array<array<string>>, corrupt string"
        return pipe_column(
            from_json(result_set_json, schema, _STRICT_JSON_OPTIONS), null_if_invalid
        )


class BoxScoreLayout:
    """Nested layout: a game with home and away teams, each with ``players`` and their ``statistics``."""

    def decode(self, body: Column) -> Column:
        """Null for another shape. Else the ``missing`` fields, and as ``texts`` each record's field values."""
        player_schema = _build_string_schema(
            PLAYER_FIELDS, statistics=_build_string_schema(STATISTICS_FIELDS)
        )
        team_schema = _build_string_schema(
            TEAM_FIELDS, players=f"array<{player_schema}>"
        )
        game_schema = _build_string_schema(
            GAME_FIELDS, **dict.fromkeys(SIDES.values(), team_schema)
        )

        def check_missing_fields(raw_records: Column) -> Column:
            # A struct cannot distinguish a missing field from a null one, so that requires reparsing the body. This
            # is rarely needed: nothing is missing if the first record has a value for every field.
            has_nulls = exists(get(raw_records, 0), isnull)
            missing_fields = when(has_nulls, self._absent_fields(body)).otherwise(
                array()
            )
            return when(
                forall(raw_records, isnotnull),
                record(missing=missing_fields, texts=raw_records),
            )

        def parse_game(padded_body: Column) -> Column:
            return _parse_json_body(
                padded_body, f"boxScoreTraditional: {game_schema}"
            ).boxScoreTraditional

        return pipe_column(
            _pad_json_like_strings(body),
            parse_game,
            self._flattened,
            check_missing_fields,
        )

    def field_names(self, body: Column) -> Column:
        """Return all field names found in any player or their statistics, including unmapped ones."""
        player_fields = array_remove(self._player_keys(body), "statistics")
        return array_union(player_fields, self._statistics_keys(body))

    def teams(self, body: Column, schema: str) -> Column:
        """Return the home and away teams of a parseable body, each read with ``schema``."""
        game = self._game(
            body, _build_string_schema((), **dict.fromkeys(SIDES.values(), schema))
        )
        return pipe_column(
            game,
            lambda parsed_game: array(*(parsed_game[side] for side in SIDES.values())),
        )

    @staticmethod
    def _flattened(game: Column) -> Column:
        def flatten_player(team: Column, player: Column) -> Column:
            field_sources = [
                (game, GAME_FIELDS),
                (team, TEAM_FIELDS),
                (player, PLAYER_FIELDS),
                (player.statistics, STATISTICS_FIELDS),
            ]
            values = {
                field: source[field]
                for source, fields in field_sources
                for field in fields
            }
            return when(
                player.isNotNull(),
                array(*(values[field] for field in BOX_SCORES.fields)),
            )

        def flatten_team(team: Column) -> Column:
            return transform(team.players, lambda player: flatten_player(team, player))

        return concat(*(flatten_team(game[side]) for side in SIDES.values()))

    @staticmethod
    def _game(body: Column, schema: str) -> Column:
        return from_json(
            body, f"boxScoreTraditional {schema}", _STRICT_JSON_OPTIONS
        ).boxScoreTraditional

    def _players(self, body: Column, schema: str) -> Column:
        return flatten(self.teams(body, f"struct<players: array<{schema}>>").players)

    def _player_keys(self, body: Column) -> Column:
        return _distinct_keys(self._players(body, _JSON_OBJECT_SCHEMA))

    def _statistics_keys(self, body: Column) -> Column:
        return _distinct_keys(
            self._players(body, f"struct<statistics: {_JSON_OBJECT_SCHEMA}>").statistics
        )

    def _absent_fields(self, body: Column) -> Column:
        """The mapped fields that no record has. A team without players is part of no record."""
        teams_with_players = F.filter(
            self.teams(body, _JSON_OBJECT_SCHEMA),
            lambda team: json_array_length(team.players) > 0,
        )
        field_checks = [
            (GAME_FIELDS, map_keys(self._game(body, _JSON_OBJECT_SCHEMA))),
            (TEAM_FIELDS, _distinct_keys(teams_with_players)),
            (PLAYER_FIELDS, self._player_keys(body)),
            (STATISTICS_FIELDS, self._statistics_keys(body)),
        ]
        return concat(
            *(
                array_except(lit(list(expected)), actual)
                for expected, actual in field_checks
            )
        )


def get_layout(feed: Feed) -> TabularLayout | BoxScoreLayout:
    """Return the layout of a feed's response bodies."""
    return BoxScoreLayout() if feed is BOX_SCORES else TabularLayout(list(feed.fields))


def _build_string_schema(fields: Iterable[str], **nested_types: str) -> str:
    """Build a DDL struct type with ``fields`` as strings, plus any ``nested_types``."""
    field_types = dict.fromkeys(fields, "string") | nested_types
    return f"struct<{', '.join(f'{name}: {sql_type}' for name, sql_type in field_types.items())}>"


def _select_by_index(values: Column, indices: Column) -> Column:
    return transform(indices, lambda index: get(values, index))


def _distinct_keys(maps: Column) -> Column:
    return array_distinct(flatten(transform(array_compact(maps), map_keys)))
