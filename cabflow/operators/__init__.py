"""DataFrame-to-DataFrame operators: projections, joins, aggregates, rankings, loads and checks."""
