"""Audits, investigations and summaries over the feeds, the warehouse and its alerts."""
