"""The fund pipeline: staging, star schema, NAV marts, reports and checks."""
