"""Table readers, CSV feed parsing and loading, CSV file loads and table writes."""
