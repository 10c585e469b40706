"""Models that use previous migration rehearsals and labeled cases to prioritize investigation."""
