"""Generic DataFrame operations used to build the warehouse."""
