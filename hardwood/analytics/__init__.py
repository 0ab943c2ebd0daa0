"""Exact and approximate statistics for games, players, lineups and teams."""
