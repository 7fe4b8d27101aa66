"""Business rules as Spark column expressions (see ``columns``)."""
