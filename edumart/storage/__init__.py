"""Table storage, warehouse layers and shared scratch space."""
