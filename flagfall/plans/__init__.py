"""Warehouse table definitions, from staging to marts, and the jobs that build and maintain them."""
