"""Data sources and sinks: the paginated service, document exports and the warehouse."""
