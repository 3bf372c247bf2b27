"""Output sinks for table overwrites, versioned results, merged tables and workbooks."""
