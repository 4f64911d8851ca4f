"""hubpulse: a Spark-native lakehouse for public code-hosting activity events.

Hourly JSON archives are ingested into a bronze table, refined into a typed,
checked and deduplicated silver table (with a quarantine for rejects), and
modelled into a star schema (calendar, actor, event-type and versioned
repository dimensions; event, repository-day and language-day facts).
Business reports and audits run on that model.

Everything is expressed with the DataFrame / SQL API so Catalyst can prune,
push down and plan the work; sinks are plain Parquet folders.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
