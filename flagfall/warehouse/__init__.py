"""Table storage, warehouse environments and layers, and catalog registration."""
