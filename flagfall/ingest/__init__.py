"""Ingestion of the published monthly trip files into the bronze layer."""
