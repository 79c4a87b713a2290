"""Employee reporting lines, identities, pay tiers and leaderboards."""
