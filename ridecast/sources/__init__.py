"""sources of ridecast."""
