"""Data quality checks for the stored layers, and audits that diagnose issues and trace them to their source."""
