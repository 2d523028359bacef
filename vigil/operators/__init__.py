"""DataFrame -> DataFrame steps of the moderation jobs."""
