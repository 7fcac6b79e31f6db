"""Query plans: dimension, fact and KPI tables, checks, measures and analytics."""
