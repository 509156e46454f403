"""Generic DataFrame transformations, independent of the taxi domain and the storage layer."""
