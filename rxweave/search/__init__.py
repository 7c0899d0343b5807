"""Literature search: Boolean queries over a persistent positional index of articles."""
