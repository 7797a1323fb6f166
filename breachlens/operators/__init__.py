"""DataFrame-to-DataFrame operators behind every report and audit."""
