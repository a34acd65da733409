"""Column-level helpers: pseudonyms, ids, links, calendar months and scoring."""
