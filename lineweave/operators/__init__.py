"""DataFrame operators that transform search hits and rules into matches, edges and ETL resources."""
