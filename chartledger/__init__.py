"""A Spark patient registry that builds validated, versioned data marts from visit exports."""

__version__ = "0.1.0"
