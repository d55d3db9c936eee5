"""Sources and sinks: input tables, the bronze snapshot store, the remote
fetch that lands snapshots, and the silver, staging and gold writers."""
