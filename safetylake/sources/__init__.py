"""Readers for external sources: coded CSV releases, weather responses, scoring requests and logs."""
