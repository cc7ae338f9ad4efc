"""DataFrame -> DataFrame operators of the trip jobs."""
