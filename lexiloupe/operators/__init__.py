"""DataFrame transformations and models. Nothing in this package publishes output."""
