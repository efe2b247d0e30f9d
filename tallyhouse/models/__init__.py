"""Models learned from the warehouse tables."""
