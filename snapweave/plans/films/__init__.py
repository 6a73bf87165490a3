"""Jobs that build actor histories and the co-star network from film credits."""
