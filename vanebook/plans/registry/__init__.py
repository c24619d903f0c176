"""Reports and data repairs for the object registry's status and plan periods."""
