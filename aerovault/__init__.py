"""Spark-native change-data-capture, Data Vault and reporting jobs for an airline booking model."""
