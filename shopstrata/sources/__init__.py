"""Data sources and sinks: exports, the warehouse, databases and the product search API."""
