"""Sources and sinks for data and models: files, tables, topics and model directories."""
