"""Physical sites, which may have traded under several shop ids."""
