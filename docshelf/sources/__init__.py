"""Sources and sinks: input tables, JSON files, stored collections and external targets."""
