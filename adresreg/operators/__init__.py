"""DataFrame operators of the register."""
