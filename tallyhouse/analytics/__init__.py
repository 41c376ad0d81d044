"""Business analytics queries over the star schema."""
