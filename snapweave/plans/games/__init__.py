"""Jobs for box scores and the property graph of players, games and teams."""
