"""Entity resolution: duplicate registrations, returning clients and connected companies."""
