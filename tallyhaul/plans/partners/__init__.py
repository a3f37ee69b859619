"""Report metrics computed across all partners and countries."""
