"""Jobs that build and refresh the warehouse tables."""
