"""Read the desk's tables and publish new table versions."""
