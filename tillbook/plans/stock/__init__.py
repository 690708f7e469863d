"""Stock levels, alerts and audits."""
