"""Readers for stored tables, the message log, CSV dumps and comment feeds."""
