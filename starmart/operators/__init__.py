"""DataFrame -> DataFrame operators of the star-schema refresh."""
