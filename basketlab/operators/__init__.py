"""DataFrame transformations for analytics, based on the schemas in ``basketlab.schemas``."""
