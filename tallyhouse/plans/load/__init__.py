"""Jobs that load exports into warehouse tables and keep those tables up to date."""
