"""operators of ridecast."""
