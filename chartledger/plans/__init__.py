"""The registry's business logic as DataFrame transformations. None of them publishes tables."""
