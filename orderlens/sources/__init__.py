"""Reading and writing the shop's tables: declared schemas, staged typing,
CSV exports, JDBC publishing, export validation and table generation."""
