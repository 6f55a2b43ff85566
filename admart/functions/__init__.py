"""Column-level building blocks: typing, KPIs, lifecycle rules and calendars."""
