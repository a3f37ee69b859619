"""Partner report sections, document generation and multi-partner batch runs."""
