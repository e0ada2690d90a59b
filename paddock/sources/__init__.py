"""Sources and sinks: warehouse tables, landed API pages and JDBC."""
