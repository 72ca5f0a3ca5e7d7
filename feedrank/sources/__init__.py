"""Loading feed tables and parsing raw daily log lines."""
