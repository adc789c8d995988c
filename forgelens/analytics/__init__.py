"""Developer and repository analytics, implemented as DataFrame transformations."""
