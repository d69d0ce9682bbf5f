"""End-to-end jobs: feature builds, message generation and the table-level queries."""
