"""Sources and sinks: delimited text, quote files, warehouse tables, ORC, Avro, JDBC,
images and web pages. Every reader pushes its filters and column choice into the scan."""
