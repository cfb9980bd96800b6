"""streaming of ridecast."""
