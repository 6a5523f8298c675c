"""Arriving purchase lines: parsing, exactly-once landing, running totals and
the streaming shortlist refresh."""
