"""Readers for the odds log, its dimensions and the game tables."""

from oddslab.sources.tables import (
    GAME_TABLES,
    HOUSES_SCHEMA,
    MATCH_RESULTS_SCHEMA,
    MATCHES_SCHEMA,
    ODDS_LINES_SCHEMA,
    read_game_features,
    read_game_features_test,
    read_houses,
    read_match_results,
    read_matches,
    read_odds_lines,
    table_path,
)

__all__ = [
    "GAME_TABLES",
    "HOUSES_SCHEMA",
    "MATCH_RESULTS_SCHEMA",
    "MATCHES_SCHEMA",
    "ODDS_LINES_SCHEMA",
    "read_game_features",
    "read_game_features_test",
    "read_houses",
    "read_match_results",
    "read_matches",
    "read_odds_lines",
    "table_path",
]
