"""``DataFrame -> DataFrame`` steps: filters, input checks, rollups, reshapes and joins."""
