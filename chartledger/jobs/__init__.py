"""Jobs that write to a store. Each validates its staged output before publishing it."""
