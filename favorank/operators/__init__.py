"""Table-level operators, each a function of DataFrames returning a DataFrame.

``catalogue``  one title per movie id, title lookup, catalogue profiles
``favourites`` each user's favourite, counts per title, the report, top-k
``nesting``    ratings nested per movie and flattened back
``lines``      routing, parsing, headers and quarantine of raw export lines
``quality``    profiles of invalid, orphan, repeated and skewed rows
``model``      the ALS rating model and each user's predicted favourite
"""
