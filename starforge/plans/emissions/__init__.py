"""County greenhouse-gas emissions: typed ingest, rankings, ratios and maps."""
