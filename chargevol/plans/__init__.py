"""Plans: the feeds, reports, history and exports built from the operators."""
