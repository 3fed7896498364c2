"""DataFrame -> DataFrame building blocks for the star and its audits."""
