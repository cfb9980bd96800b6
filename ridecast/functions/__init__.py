"""functions of ridecast."""
