"""Sources and sinks: manifest files and lines, stored tables and CSV exports."""
