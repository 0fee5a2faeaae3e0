"""DataFrame operators: ingest shaping, features, data quality, model, reporting."""
