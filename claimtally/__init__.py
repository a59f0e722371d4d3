"""Consolidate and audit the quarterly claims ledgers of health-plan companies on Apache Spark."""
